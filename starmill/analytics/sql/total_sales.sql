-- The revenue of the whole fact.
SELECT total_sales FROM headline_measures
