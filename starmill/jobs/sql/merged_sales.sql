-- The clean lines of the orders that the delta does not hold, and those of the delta.
WITH incoming AS (
    WITH crm_sales_details AS (SELECT * FROM crm_sales_delta WHERE sls_ord_num IS NOT NULL)
    SELECT * FROM ${silver_sales}
)
SELECT * EXCLUDE (dwh_create_date), false AS from_delta FROM silver_sales ANTI JOIN incoming USING (sls_ord_num)
UNION ALL
SELECT * EXCLUDE (dwh_create_date), true FROM incoming
