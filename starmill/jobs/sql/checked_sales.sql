-- Every clean line with the checks that it fails, and whether it is published.
SELECT
    *,
    CASE
        WHEN reasons IS NOT NULL THEN 'quarantined'
        WHEN 20 * count(reasons) OVER () > count(*) OVER () THEN 'held'
        ELSE 'published'
    END AS status
FROM (
    SELECT
        * EXCLUDE (dwh_create_date),
        nullif(concat_ws(
            ',',
            if(sls_order_dt <= DATE '2050-01-01', NULL, 'order_date'),
            if(least(sls_ship_dt, sls_due_dt) < sls_order_dt, 'date_order', NULL),
            if(least(sls_quantity, sls_price) > 0 AND sls_sales = sls_quantity * sls_price, NULL, 'amounts'),
            if(sls_prd_key IN (SELECT prd_key FROM silver_products), NULL, 'product'),
            if(sls_cust_id IN (SELECT cst_id FROM silver_customers), NULL, 'customer')
        ), '') AS reasons
    FROM silver_sales
)
