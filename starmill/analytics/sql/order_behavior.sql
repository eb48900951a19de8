-- Monthly means and counts over the dated orders.
SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    count(*) AS total_orders,
    avg(line_count) AS avg_lines,
    avg(sales_amount) AS avg_order_value,
    avg(shipping_date - order_date) AS avg_days_to_ship,
    count(*) FILTER (shipping_date > due_date) AS late_orders,
    count(gap) AS repeat_orders,
    avg(gap) AS avg_days_since_previous
FROM (
    SELECT *, if(customer_key IS NULL, NULL, order_date - lag(order_date) OVER history) AS gap
    FROM fact_orders
    WHERE order_date IS NOT NULL
    WINDOW history AS (PARTITION BY customer_key ORDER BY order_date, order_number)
)
GROUP BY ALL
