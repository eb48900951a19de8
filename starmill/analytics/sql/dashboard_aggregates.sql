-- Sales metrics for every subset of year, category and country.
SELECT
    grouping(order_year, category, country)::INT AS rollup_level,
    order_year,
    category,
    country,
    sum(sales_amount)::BIGINT AS total_revenue,
    sum(quantity)::BIGINT AS total_items_sold,
    count(DISTINCT order_number) AS total_orders,
    count(DISTINCT customer_key) AS total_customers
FROM (SELECT *, year(order_date)::INT AS order_year FROM wide_sales)
GROUP BY CUBE (order_year, category, country)
HAVING count(*) > 0
