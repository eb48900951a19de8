-- The clean customers without their load time.
SELECT * EXCLUDE (dwh_create_date) FROM silver_customers
