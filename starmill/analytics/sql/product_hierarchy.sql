-- The category, subcategory and name of current products.
SELECT category, subcategory, product_name FROM dim_products GROUP BY ALL ORDER BY ALL NULLS FIRST
