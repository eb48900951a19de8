-- Monthly totals with their change and running sum.
WITH months AS (
    SELECT
        date_trunc('month', order_date)::DATE AS order_month,
        sum(coalesce(sales_amount, 0))::BIGINT AS revenue,
        count(DISTINCT order_number) AS total_orders,
        count(DISTINCT customer_key) AS total_customers
    FROM fact_sales
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    months.*,
    months.revenue - earlier.revenue AS revenue_change,
    (sum(months.revenue) OVER (ORDER BY months.order_month))::BIGINT AS running_revenue
FROM months
LEFT JOIN months AS earlier ON earlier.order_month + INTERVAL 1 MONTH = months.order_month
