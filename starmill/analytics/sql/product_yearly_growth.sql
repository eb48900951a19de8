-- Yearly revenue per product key beside the year before.
WITH years AS (
    SELECT
        product_key,
        year(order_date)::INT AS order_year,
        product_name,
        sum(coalesce(sales_amount, 0))::BIGINT AS revenue
    FROM wide_sales
    WHERE product_key IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    years.*,
    earlier.revenue AS previous_revenue,
    if(earlier.revenue > 0, (years.revenue - earlier.revenue) / earlier.revenue, NULL) AS growth_rate
FROM years
LEFT JOIN years AS earlier ON earlier.product_key = years.product_key AND earlier.order_year + 1 = years.order_year
