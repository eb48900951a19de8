-- The five names with the lowest revenue.
FROM revenue_by_name ORDER BY total_revenue NULLS FIRST, product_name NULLS FIRST LIMIT 5
