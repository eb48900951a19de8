-- The latest record of each customer id, cleaned.
SELECT
    cst_id,
    cst_key,
    trim(cst_firstname, ' ') AS cst_firstname,
    trim(cst_lastname, ' ') AS cst_lastname,
    coalesce(MAP {'S': 'Single', 'M': 'Married'}[upper(trim(cst_material_status, ' '))], 'n/a') AS cst_material_status,
    coalesce(MAP {'F': 'Female', 'M': 'Male'}[upper(trim(cst_gndr, ' '))], 'n/a') AS cst_gndr,
    cst_create_date,
    TIMESTAMP '2025-01-01' AS dwh_create_date
FROM (
    SELECT DISTINCT ON (cst_id) *
    FROM crm_cust_info
    WHERE cst_id IS NOT NULL
    ORDER BY
        cst_id, cst_create_date DESC, cst_key DESC, cst_firstname DESC, cst_lastname DESC,
        cst_material_status DESC, cst_gndr DESC
)
