-- Every loadable line with its values as they are stored, and whether cleaning keeps it.
WITH layouts (file_name, table_name, numbers, times) AS (
    VALUES
        ('cust_info.csv', 'crm_cust_info', [1], []::INT[]), ('prd_info.csv', 'crm_prd_info', [1, 4], [6, 7]),
        ('sales_details.csv', 'crm_sales_details', [3, 4, 5, 6, 7, 8, 9], []),
        ('CUST_AZ12.csv', 'erp_cust_az12', [], []), ('LOC_A101.csv', 'erp_loc_a101', [], []),
        ('PX_CAT_G1V2.csv', 'erp_px_cat_giv2', [], [])
),
stored AS (
    SELECT
        *,
        list_transform(fields, lambda field, place: CASE
            WHEN list_contains(numbers, place) THEN coalesce(try_cast(field AS BIGINT)::VARCHAR, '')
            WHEN list_contains(times, place) AND len(field) = 10 THEN field || ' 00:00:00'
            ELSE field
        END) AS cells
    FROM judged_lines
    JOIN layouts USING (file_name)
    WHERE reason IS NULL
)
SELECT
    table_name, folder, file_name, line_no, array_to_string(cells, ',') AS row_values,
    table_name <> 'crm_cust_info' OR cells[1] <> '' AND 1 = row_number() OVER (
        PARTITION BY table_name, cells[1] ORDER BY cells[7] DESC, cells DESC, folder, line_no
    ) AS reaches_silver
FROM stored
