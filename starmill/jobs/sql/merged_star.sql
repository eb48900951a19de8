-- The merged lines on the keys of the first star, extended for the members that the deltas bring.
WITH costs AS (
    SELECT prd_key AS product_number, max(prd_cost) AS cost
    FROM merged_product_versions
    WHERE prd_end_dt IS NULL AND prd_key IS NOT NULL
    GROUP BY ALL
),
product_keys AS (
    SELECT product_key, product_number FROM dim_products
    UNION ALL
    SELECT (SELECT count(*) FROM dim_products) + row_number() OVER (ORDER BY product_number), product_number
    FROM costs ANTI JOIN dim_products USING (product_number)
)
SELECT
    sls_ord_num AS order_number,
    product_key,
    customer_key,
    sls_order_dt AS order_date,
    sls_ship_dt AS shipping_date,
    sls_due_dt AS due_date,
    sls_sales AS sales_amount,
    sls_quantity AS quantity,
    sls_price AS price,
    cst_lastname AS last_name,
    cost
FROM merged_sales
LEFT JOIN product_keys ON product_keys.product_number = sls_prd_key
LEFT JOIN costs ON costs.product_number = sls_prd_key
LEFT JOIN extended_customer_keys ON customer_id = sls_cust_id
LEFT JOIN merged_customers ON cst_id = sls_cust_id
