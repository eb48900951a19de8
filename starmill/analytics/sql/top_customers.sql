-- The ten customers with the highest revenue.
FROM revenue_by_customer ORDER BY total_revenue DESC, customer_key NULLS FIRST LIMIT 10
