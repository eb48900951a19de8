-- The five names with the highest revenue.
FROM revenue_by_name ORDER BY total_revenue DESC, product_name NULLS FIRST LIMIT 5
