-- The frequency of each value of the coded columns.
SELECT layer, table_name, column_name, value, count(*) AS row_count
FROM text_cells
WHERE column_name NOT IN ('cst_firstname', 'cst_lastname', 'prd_nm')
GROUP BY ALL
