-- The quantity of the whole fact.
SELECT total_items_sold FROM headline_measures
