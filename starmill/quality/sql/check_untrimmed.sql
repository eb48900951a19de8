-- Values with an outer space.
SELECT layer, table_name, column_name, value, count(*) AS row_count
FROM text_cells
WHERE column_name IN ('cst_firstname', 'cst_lastname', 'cst_gndr', 'prd_nm', 'cat', 'subcat', 'maintenance')
    AND (value LIKE ' %' OR value LIKE '% ')
GROUP BY ALL
