-- Raw compact dates within the plausible numbers that name no day.
SELECT column_name, raw_value, count(*) AS row_count
FROM crm_sales_details UNPIVOT (raw_value FOR column_name IN (sls_order_dt, sls_ship_dt, sls_due_dt))
WHERE raw_value BETWEEN 10000000 AND 20500101 AND try_strptime(raw_value::TEXT, '%Y%m%d') IS NULL
GROUP BY ALL
