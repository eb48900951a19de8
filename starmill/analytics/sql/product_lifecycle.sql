-- Versions, first, last and best sales of each product number.
WITH launches AS (
    SELECT prd_key AS product_number, count(*) AS version_count, min(prd_start_dt) AS launch_date
    FROM silver_products
    WHERE prd_key IS NOT NULL
    GROUP BY ALL
),
sold AS (
    SELECT sls_prd_key AS product_number, sls_order_dt, date_trunc('month', sls_order_dt)::DATE AS sale_month, sls_sales
    FROM silver_sales
),
peaks AS (
    SELECT product_number, sale_month AS peak_month
    FROM sold
    WHERE sale_month IS NOT NULL
    GROUP BY product_number, sale_month
    QUALIFY row_number() OVER (PARTITION BY product_number ORDER BY sum(coalesce(sls_sales, 0)) DESC, sale_month) = 1
)
SELECT
    product_number,
    version_count,
    launch_date,
    min(sls_order_dt) AS first_sale,
    max(sls_order_dt) AS last_sale,
    count(DISTINCT sale_month) AS active_months,
    peak_month,
    sum(coalesce(sls_sales, 0))::BIGINT AS total_revenue
FROM launches
LEFT JOIN sold USING (product_number)
LEFT JOIN peaks USING (product_number)
GROUP BY ALL
