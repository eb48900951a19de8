-- Customer keys per gender.
SELECT gender, count(*) AS total_customers FROM dim_customers GROUP BY ALL ORDER BY 2 DESC, 1
