-- Active customers per cohort and month since the first order.
WITH activity AS (
    SELECT
        customer_key,
        order_date,
        date_trunc('month', min(order_date) OVER (PARTITION BY customer_key))::DATE AS cohort_month
    FROM fact_sales
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, order_date)::INT AS months_since,
    count(DISTINCT customer_key) AS active_customers,
    cohort_size,
    active_customers / cohort_size AS retention
FROM activity
JOIN (SELECT cohort_month, count(DISTINCT customer_key) AS cohort_size FROM activity GROUP BY ALL) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
