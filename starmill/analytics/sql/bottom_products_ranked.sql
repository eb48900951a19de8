-- The first five ranks by lowest revenue.
SELECT *, rank() OVER (ORDER BY total_revenue NULLS FIRST) AS revenue_rank
FROM revenue_by_name
QUALIFY revenue_rank <= 5
