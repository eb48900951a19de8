-- The truncated mean cost per category.
SELECT category, (sum(cost) // count(*))::BIGINT AS average_price
FROM dim_products
GROUP BY ALL
ORDER BY 2 DESC, 1 NULLS FIRST
