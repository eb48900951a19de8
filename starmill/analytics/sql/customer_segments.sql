-- Each customer key's history and segment.
SELECT
    customer_key,
    count(DISTINCT order_number) AS total_orders,
    coalesce(sum(sales_amount), 0)::BIGINT AS total_spend,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date,
    date_diff('month', first_order_date, last_order_date)::INT AS lifespan_months,
    CASE
        WHEN count(fact_sales.customer_key) = 0 THEN 'No purchases'
        WHEN (lifespan_months >= 12) IS NOT TRUE THEN 'Short-term'
        WHEN total_spend > 5000 THEN 'High value'
        ELSE 'Regular'
    END AS segment
FROM dim_customers
LEFT JOIN fact_sales USING (customer_key)
GROUP BY customer_key
