-- The first five ranks by highest revenue.
SELECT *, rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank FROM revenue_by_name QUALIFY revenue_rank <= 5
