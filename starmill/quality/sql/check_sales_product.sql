-- Raw lines of an unknown product.
FROM crm_sales_details ANTI JOIN silver_products ON prd_key = sls_prd_key
WHERE sls_prd_key IS NOT NULL
