-- Lines shipped after their due date.
FROM (
    SELECT
        'bronze' AS layer, sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
        NULL::INT AS days_late
    FROM crm_sales_details
    UNION ALL
    SELECT
        'silver', sls_ord_num, sls_prd_key, sls_cust_id, strftime(COLUMNS('_dt$'), '%Y%m%d')::INT,
        (silver_sales.sls_ship_dt - silver_sales.sls_due_dt)::INT
    FROM silver_sales
)
WHERE sls_ship_dt > sls_due_dt
