-- The customers' versions, over the records of the full extract and of the delta.
WITH records AS (
    SELECT DISTINCT ON (cst_id, cst_create_date)
        cst_id,
        cst_create_date AS valid_from,
        {
            'cst_key': cst_key,
            'cst_firstname': trim(cst_firstname, ' '),
            'cst_lastname': trim(cst_lastname, ' '),
            'cst_material_status':
                coalesce(MAP {'S': 'Single', 'M': 'Married'}[upper(trim(cst_material_status, ' '))], 'n/a'),
            'cst_gndr': coalesce(MAP {'F': 'Female', 'M': 'Male'}[upper(trim(cst_gndr, ' '))], 'n/a')
        } AS person
    FROM (SELECT *, 0 AS sent FROM crm_cust_info UNION ALL SELECT *, 1 FROM crm_cust_delta)
    WHERE cst_id IS NOT NULL
    ORDER BY sent DESC, cst_key DESC, cst_firstname DESC, cst_lastname DESC, cst_material_status DESC, cst_gndr DESC
),
changes AS (
    SELECT * FROM records
    QUALIFY person IS DISTINCT FROM lag(person) OVER (PARTITION BY cst_id ORDER BY valid_from NULLS FIRST)
)
SELECT
    cst_id, row_number() OVER in_time AS version_no, person.*,
    valid_from, lead(valid_from) OVER in_time - 1 AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY cst_id ORDER BY valid_from NULLS FIRST)
