-- The six headline measures, one row each.
FROM headline_measures UNPIVOT INCLUDE NULLS (
    measure_value FOR measure_name IN (
        total_sales AS 'Total Sales',
        total_items_sold AS 'Total Items Sold',
        average_price AS 'Average Price',
        total_orders AS 'Total Orders',
        total_products AS 'Total Products',
        total_customers AS 'Total Customers'
    )
)
