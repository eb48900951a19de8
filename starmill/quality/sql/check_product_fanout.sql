-- Product numbers that the dimension repeats.
SELECT product_number AS prd_key, count(*) AS row_count FROM dim_products GROUP BY ALL HAVING row_count > 1
