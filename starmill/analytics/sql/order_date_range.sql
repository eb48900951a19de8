-- The span of the order dates.
SELECT
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date,
    (year(last_order_date) - year(first_order_date))::INT AS years_of_sales
FROM fact_sales
