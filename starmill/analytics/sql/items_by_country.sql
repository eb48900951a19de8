-- Quantity per country.
SELECT country, sum(quantity)::BIGINT AS total_items_sold FROM wide_sales GROUP BY ALL ORDER BY 2 DESC, 1 NULLS FIRST
