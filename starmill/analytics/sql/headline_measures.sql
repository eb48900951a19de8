-- The six headline measures in one row.
SELECT
    sum(sales_amount)::BIGINT AS total_sales,
    sum(quantity)::BIGINT AS total_items_sold,
    (sum(price) // nullif(count(price), 0))::BIGINT AS average_price,
    count(DISTINCT order_number) AS total_orders,
    (SELECT count(*) FROM dim_products) AS total_products,
    (SELECT count(*) FROM dim_customers) AS total_customers
FROM fact_sales
