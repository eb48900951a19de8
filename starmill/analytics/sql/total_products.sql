-- The size of the product dimension.
SELECT total_products FROM headline_measures
