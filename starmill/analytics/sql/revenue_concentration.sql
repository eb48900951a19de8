-- The buyers in ten bands by revenue, highest first, with each band's part of the revenue.
WITH buyers AS (
    SELECT sum(coalesce(sales_amount, 0)) AS spend FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key
),
bands AS (
    SELECT band::INT AS band, count(*) AS total_customers, sum(spend)::BIGINT AS total_revenue
    FROM (SELECT *, (row_number() OVER (ORDER BY spend DESC) - 1) * 10 // count(*) OVER () + 1 AS band FROM buyers)
    GROUP BY ALL
)
SELECT
    *,
    total_revenue / nullif(sum(total_revenue) OVER (), 0) AS revenue_share,
    sum(total_revenue) OVER (ORDER BY band) / nullif(sum(total_revenue) OVER (), 0) AS running_share
FROM bands
