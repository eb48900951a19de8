-- The number of distinct orders.
SELECT total_orders FROM headline_measures
