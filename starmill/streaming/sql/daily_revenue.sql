-- Lines, items and revenue per order date and category.
SELECT
    sls_order_dt AS order_date,
    category,
    count(*) AS line_count,
    sum(sls_quantity)::BIGINT AS total_items_sold,
    sum(sls_sales)::BIGINT AS total_revenue
FROM silver_sales
LEFT JOIN dim_products ON product_number = sls_prd_key
GROUP BY ALL
