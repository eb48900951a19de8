-- Fact rows without a customer, with their product.
FROM fact_sales LEFT JOIN dim_products USING (product_key) WHERE customer_key IS NULL
