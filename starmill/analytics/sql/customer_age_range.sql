-- The span of the customers' birthdates.
SELECT
    min(birthdate) AS oldest_customer,
    (2025 - year(oldest_customer))::INT AS oldest_age,
    max(birthdate) AS youngest_customer,
    (2025 - year(youngest_customer))::INT AS youngest_age
FROM dim_customers
