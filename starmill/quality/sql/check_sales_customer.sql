-- Raw lines of an unknown customer.
FROM crm_sales_details ANTI JOIN silver_customers ON cst_id = sls_cust_id
WHERE sls_cust_id IS NOT NULL
