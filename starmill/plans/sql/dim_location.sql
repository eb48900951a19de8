-- The customers' countries, numbered.
SELECT row_number() OVER (ORDER BY country NULLS FIRST) AS location_key, country
FROM (SELECT DISTINCT country FROM dim_customers)
