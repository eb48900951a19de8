-- Each distinct raw value beside its standardised form.
WITH raw (column_name, raw_value) AS (
    SELECT 'cst_material_status', cst_material_status FROM crm_cust_info
    UNION ALL SELECT 'cst_gndr', cst_gndr FROM crm_cust_info
    UNION ALL SELECT 'prd_line', prd_line FROM crm_prd_info
    UNION ALL SELECT 'gen', gen FROM erp_cust_az12
    UNION ALL SELECT 'cntry', cntry FROM erp_loc_a101
    UNION ALL SELECT 'maintenance', maintenance FROM erp_px_cat_giv2
),
labels (coded_column, code, label) AS (
    VALUES
        ('cst_material_status', 'S', 'Single'), ('cst_material_status', 'M', 'Married'),
        ('cst_gndr', 'F', 'Female'), ('cst_gndr', 'M', 'Male'),
        ('prd_line', 'M', 'Mountain'), ('prd_line', 'R', 'Road'),
        ('prd_line', 'S', 'Other Sales'), ('prd_line', 'T', 'Touring'),
        ('gen', 'F', 'Female'), ('gen', 'FEMALE', 'Female'), ('gen', 'M', 'Male'), ('gen', 'MALE', 'Male'),
        ('cntry', 'DE', 'Germany'), ('cntry', 'US', 'United States'), ('cntry', 'USA', 'United States'),
        ('cntry', 'UNITEDKINGDOM', 'United Kingdom'), ('cntry', '', 'n/a')
),
counted AS (
    SELECT
        column_name,
        raw_value,
        if(
            column_name IN ('gen', 'cntry', 'maintenance'),
            regexp_replace(raw_value, '[ \t\n\r]', '', 'g'),
            trim(raw_value, ' ')
        ) AS bare,
        count(*) AS row_count
    FROM raw
    GROUP BY ALL
)
SELECT
    column_name,
    raw_value,
    CASE
        WHEN label IS NOT NULL THEN label
        WHEN column_name = 'cntry' AND bare ILIKE 'united%' THEN regexp_replace(bare, 'united', 'United ', 'gi')
        WHEN column_name IN ('cntry', 'maintenance') THEN bare
        ELSE 'n/a'
    END AS clean_value,
    row_count
FROM counted
LEFT JOIN labels ON coded_column = column_name AND code = upper(bare)
