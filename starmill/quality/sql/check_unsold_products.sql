-- Raw product versions that are on no order line.
FROM (SELECT prd_id, prd_key, prd_key[7:] AS product_number, prd_nm FROM crm_prd_info)
ANTI JOIN crm_sales_details ON sls_prd_key = product_number
WHERE prd_key IS NOT NULL
