-- The raw lines that fail each sales check.
SELECT check_name, (SELECT count(*) FROM crm_sales_details) AS lines_seen, lines_failed
FROM (
    SELECT 'check_int_date' AS check_name, count(*) AS lines_failed
    FROM crm_sales_details
    WHERE least(sls_order_dt, sls_ship_dt, sls_due_dt) < 10000000
        OR greatest(sls_order_dt, sls_ship_dt, sls_due_dt) > 20500101
    UNION ALL SELECT 'check_order_dates', count(*) FROM check_order_dates WHERE layer = 'bronze'
    UNION ALL SELECT 'check_sales_consistency', count(*) FROM check_sales_consistency WHERE layer = 'bronze'
    UNION ALL SELECT 'check_sales_product', count(*) FROM check_sales_product
    UNION ALL SELECT 'check_sales_customer', count(*) FROM check_sales_customer
)
