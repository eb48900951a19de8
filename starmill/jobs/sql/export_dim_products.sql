-- The product dimension as it reads back from text, where the word NULL is a null.
SELECT * REPLACE (
    nullif(product_number, 'NULL') AS product_number,
    nullif(product_name, 'NULL') AS product_name,
    nullif(category_id, 'NULL') AS category_id,
    nullif(category, 'NULL') AS category,
    nullif(subcategory, 'NULL') AS subcategory,
    nullif(maintenance, 'NULL') AS maintenance
)
FROM dim_products
