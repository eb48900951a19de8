-- Monthly revenue per category before and after the sales delta, with what it removes and adds.
WITH lines AS (
    SELECT *, 'stored' AS part, sls_ord_num IN (SELECT sls_ord_num FROM crm_sales_delta) AS from_delta FROM silver_sales
    UNION ALL BY NAME
    SELECT *, 'merged' AS part FROM merged_sales
)
SELECT
    date_trunc('month', sls_order_dt)::DATE AS order_month,
    category,
    coalesce(sum(sls_sales) FILTER (part = 'stored'), 0)::BIGINT AS revenue_before,
    coalesce(sum(sls_sales) FILTER (part = 'stored' AND from_delta), 0)::BIGINT AS revenue_removed,
    coalesce(sum(sls_sales) FILTER (part = 'merged' AND from_delta), 0)::BIGINT AS revenue_added,
    coalesce(sum(sls_sales) FILTER (part = 'merged'), 0)::BIGINT AS revenue_after,
    count(*) FILTER (part = 'merged') AS lines_after
FROM lines
LEFT JOIN dim_products ON product_number = sls_prd_key
LEFT JOIN dim_customers ON customer_id = sls_cust_id
GROUP BY ALL
