-- Product versions with a split key and rebuilt validity ranges.
SELECT
    prd_id,
    translate(raw.prd_key[1:5], '-', '_') AS cat_id,
    raw.prd_key[7:] AS prd_key,
    prd_nm,
    coalesce(raw.prd_cost, 0) AS prd_cost,
    coalesce(
        MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other Sales', 'T': 'Touring'}[upper(trim(raw.prd_line, ' '))], 'n/a'
    ) AS prd_line,
    raw.prd_start_dt::DATE AS prd_start_dt,
    lead(raw.prd_start_dt::DATE - 1) OVER history AS prd_end_dt,
    TIMESTAMP '2025-01-01' AS dwh_create_date
FROM crm_prd_info AS raw
WINDOW history AS (
    PARTITION BY raw.prd_key
    ORDER BY
        raw.prd_start_dt NULLS FIRST, raw.prd_id NULLS FIRST, raw.prd_nm NULLS FIRST,
        raw.prd_cost NULLS FIRST, raw.prd_line NULLS FIRST
)
