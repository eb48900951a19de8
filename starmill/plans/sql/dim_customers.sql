-- Every combination of a clean customer with its ERP rows, numbered.
SELECT
    row_number() OVER (ORDER BY customer_id, country NULLS FIRST, gender, birthdate NULLS FIRST) AS customer_key,
    *
FROM (
    SELECT
        cst_id AS customer_id,
        cst_key AS customer_number,
        cst_firstname AS first_name,
        cst_lastname AS last_name,
        cntry AS country,
        cst_material_status AS marital_status,
        if(cst_gndr = 'n/a' AND gen IS NOT NULL, gen, cst_gndr) AS gender,
        bdate AS birthdate,
        cst_create_date AS create_date
    FROM silver_customers
    LEFT JOIN silver_demographics AS person ON person.cid = cst_key
    LEFT JOIN silver_locations AS place ON place.cid = cst_key
)
