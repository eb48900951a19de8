-- Order lines with the cost in force on their order date.
SELECT
    sls_ord_num,
    sls_prd_key,
    sls_order_dt,
    sls_sales,
    sls_quantity,
    prd_id,
    prd_cost,
    sls_sales - sls_quantity::BIGINT * prd_cost AS margin
FROM (SELECT *, row_number() OVER () AS line FROM silver_sales)
LEFT JOIN silver_products ON prd_key = sls_prd_key AND prd_start_dt <= sls_order_dt
QUALIFY row_number() OVER (PARTITION BY line ORDER BY prd_start_dt DESC, prd_id DESC, prd_cost DESC) = 1
