-- Raw customer records, numbered from the newest within each id.
SELECT
    *,
    row_number() OVER (
        PARTITION BY cst_id
        ORDER BY
            cst_create_date DESC, cst_key DESC, cst_firstname DESC, cst_lastname DESC,
            cst_material_status DESC, cst_gndr DESC
    ) AS flag_last
FROM crm_cust_info
