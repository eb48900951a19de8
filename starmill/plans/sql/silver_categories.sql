-- The category list with a tidy maintenance flag.
SELECT
    * REPLACE (regexp_replace(maintenance, '[ \t\n\r]', '', 'g') AS maintenance),
    TIMESTAMP '2025-01-01' AS dwh_create_date
FROM erp_px_cat_giv2
