-- The product history, cleaned anew from the raw versions that remain and those of the delta.
WITH merged AS (
    SELECT * FROM crm_prd_info ANTI JOIN crm_prd_delta USING (prd_id)
    UNION ALL
    SELECT * FROM crm_prd_delta WHERE prd_id IS NOT NULL
)
SELECT * EXCLUDE (dwh_create_date)
FROM (WITH crm_prd_info AS (SELECT * FROM merged) SELECT * FROM ${silver_products})
