-- For every day up to the run date, the orders that are in the backlog at the end of the day.
WITH dated AS (
    SELECT
        coalesce(order_date, least(shipping_date, due_date)) AS placed,
        if(shipping_date IS NULL, DATE 'infinity', greatest(shipping_date, order_date)) AS shipped,
        due_date,
        count(*) AS orders
    FROM fact_orders
    GROUP BY ALL
),
days AS (
    SELECT unnest(generate_series(min(placed), DATE '2025-01-01', INTERVAL 1 DAY))::DATE AS calendar_date FROM dated
)
SELECT
    calendar_date,
    sum(if(placed = calendar_date, orders, 0))::BIGINT AS orders_placed,
    sum(if(shipped = calendar_date, orders, 0))::BIGINT AS orders_shipped,
    sum(if(shipped > calendar_date, orders, 0))::BIGINT AS open_orders,
    sum(if(shipped > calendar_date AND due_date <= calendar_date, orders, 0))::BIGINT AS overdue_orders,
    sum(if(isinf(shipped), orders, 0))::BIGINT AS unshipped_orders
FROM days
JOIN dated ON placed <= calendar_date
GROUP BY ALL
