-- Every delivered data line with its fields, and the reason if it does not fit its file's columns.
WITH layouts (file_name, width) AS (
    VALUES
        ('cust_info.csv', 7), ('prd_info.csv', 7), ('sales_details.csv', 9),
        ('CUST_AZ12.csv', 3), ('LOC_A101.csv', 2), ('PX_CAT_G1V2.csv', 4)
),
typed_columns (file_name, place, column_name, kind) AS (
    VALUES
        ('cust_info.csv', 1, 'cst_id', 'bigint'), ('cust_info.csv', 7, 'cst_create_date', 'date'),
        ('prd_info.csv', 1, 'prd_id', 'bigint'), ('prd_info.csv', 4, 'prd_cost', 'int'),
        ('prd_info.csv', 6, 'prd_start_dt', 'timestamp'), ('prd_info.csv', 7, 'prd_end_dt', 'timestamp'),
        ('sales_details.csv', 3, 'sls_cust_id', 'bigint'), ('sales_details.csv', 4, 'sls_order_dt', 'int'),
        ('sales_details.csv', 5, 'sls_ship_dt', 'int'), ('sales_details.csv', 6, 'sls_due_dt', 'int'),
        ('sales_details.csv', 7, 'sls_sales', 'int'), ('sales_details.csv', 8, 'sls_quantity', 'int'),
        ('sales_details.csv', 9, 'sls_price', 'int'), ('CUST_AZ12.csv', 2, 'bdate', 'date')
),
split AS (
    SELECT *, string_split(regexp_replace(line_text, '\r$', ''), ',') AS fields
    FROM source_file_lines
    JOIN layouts USING (file_name)
    WHERE line_no <> 1
),
unfit AS (
    SELECT folder, file_name, line_no, arg_min(column_name, place) AS column_name
    FROM (SELECT *, fields[place] AS field FROM split JOIN typed_columns USING (file_name) WHERE len(fields) = width)
    WHERE field <> '' AND CASE kind
        WHEN 'int' THEN field SIMILAR TO '-?[0-9]+' AND try_cast(field AS INT) IS NOT NULL
        WHEN 'bigint' THEN field SIMILAR TO '-?[0-9]+' AND try_cast(field AS BIGINT) IS NOT NULL
        ELSE field[1:10] SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}'
            AND year(try_cast(field[1:10] AS DATE)) >= 1
            AND (field[11:] = '' OR kind = 'timestamp' AND field[11:] SIMILAR TO ' ([01][0-9]|2[0-3])(:[0-5][0-9]){2}')
    END IS NOT TRUE
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN len(fields) <> width THEN 'field_count' WHEN column_name IS NOT NULL THEN 'bad_value' END AS reason
FROM split
LEFT JOIN unfit USING (folder, file_name, line_no)
