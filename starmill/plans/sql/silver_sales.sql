-- Order lines with real dates and repaired amounts.
SELECT
    sls_ord_num,
    sls_prd_key,
    sls_cust_id,
    if(raw.sls_order_dt BETWEEN 10000000 AND 99999999, try_strptime(raw.sls_order_dt::TEXT, '%Y%m%d')::DATE, NULL)
        AS sls_order_dt,
    if(raw.sls_ship_dt BETWEEN 10000000 AND 99999999, try_strptime(raw.sls_ship_dt::TEXT, '%Y%m%d')::DATE, NULL)
        AS sls_ship_dt,
    if(raw.sls_due_dt BETWEEN 10000000 AND 99999999, try_strptime(raw.sls_due_dt::TEXT, '%Y%m%d')::DATE, NULL)
        AS sls_due_dt,
    if(
        sls_quantity IS NULL OR raw.sls_price IS NULL,
        if(raw.sls_sales > 0, raw.sls_sales, NULL),
        sls_quantity * abs(raw.sls_price::BIGINT)
    ) AS sls_sales,
    sls_quantity,
    if(raw.sls_price > 0, raw.sls_price, raw.sls_sales::BIGINT // nullif(sls_quantity, 0)) AS sls_price,
    TIMESTAMP '2025-01-01' AS dwh_create_date
FROM crm_sales_details AS raw
