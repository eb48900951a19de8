-- The four marts, with their rows and the fact rows that they cover.
SELECT 'marts' AS layer, table_name, 'view' AS kind, column_names, row_count, matched_lines
FROM (
    VALUES
        (
            'dim_date', 'date_key,calendar_date,calendar_year,calendar_quarter,calendar_month,day_of_month,day_of_week',
            (SELECT count(*) FROM dim_date),
            (SELECT count(*) FROM fact_sales SEMI JOIN dim_date ON order_date = calendar_date)
        ),
        (
            'dim_location', 'location_key,country',
            (SELECT count(*) FROM dim_location),
            (SELECT count(*) FROM wide_sales SEMI JOIN dim_location USING (country))
        ),
        (
            'dim_category', 'category_key,category_id,category,subcategory,maintenance',
            (SELECT count(*) FROM dim_category),
            (SELECT count(*) FROM wide_sales SEMI JOIN dim_category USING (category_id))
        ),
        (
            'fact_orders',
            'order_number,customer_key,order_date,shipping_date,due_date,'
                || 'line_count,product_count,quantity,sales_amount',
            (SELECT count(*) FROM fact_orders),
            (SELECT count(*) FROM fact_sales SEMI JOIN fact_orders USING (order_number))
        )
) AS marts (table_name, column_names, row_count, matched_lines)
