-- The sales fact with the attributes that dashboards use.
SELECT
    order_number, order_date, product_key, customer_key, sales_amount, quantity, price,
    product_name, category, subcategory, product_line, cost,
    country, gender, marital_status, birthdate
FROM wide_sales
