-- The truncated mean price.
SELECT average_price FROM headline_measures
