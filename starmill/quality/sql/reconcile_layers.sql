-- Counts and totals of the order lines in each layer.
SELECT
    'bronze' AS layer,
    count(*) AS line_count,
    count(DISTINCT sls_ord_num) AS order_count,
    count(*) - count(sls_sales) AS missing_amounts,
    sum(sls_quantity)::BIGINT AS total_quantity,
    sum(sls_sales)::BIGINT AS total_sales
FROM crm_sales_details
UNION ALL
SELECT
    'silver', count(*), count(DISTINCT sls_ord_num), count(*) - count(sls_sales),
    sum(sls_quantity)::BIGINT, sum(sls_sales)::BIGINT
FROM silver_sales
UNION ALL
SELECT
    'gold', count(*), count(DISTINCT order_number), count(*) - count(sales_amount),
    sum(quantity)::BIGINT, sum(sales_amount)::BIGINT
FROM fact_sales
