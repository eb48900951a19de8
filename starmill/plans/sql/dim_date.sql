-- Every day between the first and last plausible sales date.
SELECT
    strftime(calendar_date, '%Y%m%d')::INT AS date_key,
    calendar_date,
    year(calendar_date)::INT AS calendar_year,
    quarter(calendar_date)::INT AS calendar_quarter,
    month(calendar_date)::INT AS calendar_month,
    day(calendar_date)::INT AS day_of_month,
    isodow(calendar_date)::INT AS day_of_week
FROM (
    SELECT unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM (SELECT unnest([sls_order_dt, sls_ship_dt, sls_due_dt]) AS seen FROM silver_sales)
    WHERE seen <= DATE '2050-01-01'
)
