-- Customer keys per country.
SELECT country, count(*) AS total_customers FROM dim_customers GROUP BY ALL ORDER BY 2 DESC, 1 NULLS FIRST
