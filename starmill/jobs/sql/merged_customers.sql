-- The clean customers after the delta, with what it did to each.
WITH stored AS (
    SELECT * EXCLUDE (dwh_create_date) FROM silver_customers
),
incoming AS (
    WITH crm_cust_info AS (SELECT * FROM crm_cust_delta)
    SELECT * EXCLUDE (dwh_create_date) FROM ${silver_customers}
),
changes AS (
    SELECT differing.*, if(stored.cst_id IS NULL, 'inserted', 'updated') AS action
    FROM (SELECT * FROM incoming EXCEPT SELECT * FROM stored) AS differing
    LEFT JOIN stored ON stored.cst_id = differing.cst_id
    WHERE stored.cst_create_date IS NULL OR differing.cst_create_date >= stored.cst_create_date
)
SELECT * FROM changes
UNION ALL
SELECT *, 'unchanged' FROM stored ANTI JOIN changes USING (cst_id)
