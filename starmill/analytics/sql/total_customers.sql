-- The size of the customer dimension.
SELECT total_customers FROM headline_measures
