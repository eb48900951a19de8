-- Fact rows without a product, with their customer.
FROM fact_sales LEFT JOIN dim_customers USING (customer_key) WHERE product_key IS NULL
