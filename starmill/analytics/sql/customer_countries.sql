-- The customers' countries.
SELECT country FROM dim_location ORDER BY location_key
