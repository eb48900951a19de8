-- Raw compact dates outside the plausible numbers.
SELECT column_name, raw_value, count(*) AS row_count
FROM crm_sales_details UNPIVOT (raw_value FOR column_name IN (sls_order_dt, sls_ship_dt, sls_due_dt))
WHERE raw_value NOT BETWEEN 10000000 AND 20500101
GROUP BY ALL
