-- Null keys and orphans of each link, with the orphans that NOT IN finds.
WITH tested (check_name, key) AS (
    SELECT 'check_product_category', translate(prd_key[1:5], '-', '_') FROM crm_prd_info
    UNION ALL SELECT 'check_unsold_products', prd_key[7:] FROM crm_prd_info
    UNION ALL SELECT 'check_sales_product', sls_prd_key FROM crm_sales_details
    UNION ALL SELECT 'check_sales_customer', sls_cust_id::TEXT FROM crm_sales_details
    UNION ALL SELECT 'check_demographics_customer', cid FROM silver_demographics
    UNION ALL SELECT 'check_location_customer', cid FROM silver_locations
),
listed (check_name, key) AS (
    SELECT 'check_product_category', id FROM erp_px_cat_giv2
    UNION ALL SELECT 'check_unsold_products', sls_prd_key FROM crm_sales_details
    UNION ALL SELECT 'check_sales_product', prd_key FROM silver_products
    UNION ALL SELECT 'check_sales_customer', cst_id::TEXT FROM silver_customers
    UNION ALL SELECT 'check_demographics_customer', cst_key FROM silver_customers
    UNION ALL SELECT 'check_location_customer', cst_key FROM silver_customers
),
judged AS (
    SELECT
        *,
        key NOT IN (SELECT key FROM listed WHERE listed.check_name = tested.check_name) AS surely_unlisted
    FROM tested
)
SELECT
    link AS check_name,
    (SELECT count(*) FROM tested WHERE check_name = link AND key IS NULL) AS null_keys,
    (SELECT count(*) FROM listed WHERE check_name = link AND key IS NULL) AS null_list_keys,
    (
        SELECT count(key) FROM tested ANTI JOIN listed USING (check_name, key) WHERE check_name = link
    ) AS orphans,
    (SELECT count(*) FROM judged WHERE check_name = link AND surely_unlisted) AS strict_orphans
FROM unnest([
    'check_product_category', 'check_unsold_products', 'check_sales_product', 'check_sales_customer',
    'check_demographics_customer', 'check_location_customer'
]) AS links (link)
