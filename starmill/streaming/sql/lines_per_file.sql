-- The loadable and the rejected lines of each delivered file.
SELECT
    folder,
    file_name,
    count(judged.line_no) - count(reason) AS rows_loaded,
    count(reason) AS rows_rejected
FROM source_file_lines
LEFT JOIN judged_lines AS judged USING (folder, file_name, line_no)
WHERE file_name IN (
    'cust_info.csv', 'prd_info.csv', 'sales_details.csv', 'CUST_AZ12.csv', 'LOC_A101.csv', 'PX_CAT_G1V2.csv'
)
GROUP BY ALL
