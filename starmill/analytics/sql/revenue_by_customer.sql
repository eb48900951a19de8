-- Revenue per customer key.
SELECT customer_key, first_name, last_name, sum(sales_amount)::BIGINT AS total_revenue
FROM wide_sales
GROUP BY ALL
ORDER BY total_revenue DESC, customer_key NULLS FIRST
