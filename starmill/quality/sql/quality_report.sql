-- The number of rows that each check returns in each layer.
WITH layered (check_name, layers) AS (
    SELECT 'check_primary_key', histogram(layer) FROM check_primary_key
    UNION ALL SELECT 'check_untrimmed', histogram(layer) FROM check_untrimmed
    UNION ALL SELECT 'check_null_or_negative', histogram(layer) FROM check_null_or_negative
    UNION ALL SELECT 'check_validity_order', histogram(layer) FROM check_validity_order
    UNION ALL SELECT 'check_order_dates', histogram(layer) FROM check_order_dates
    UNION ALL SELECT 'check_sales_consistency', histogram(layer) FROM check_sales_consistency
    UNION ALL SELECT 'check_date_range', histogram(layer) FROM check_date_range
)
SELECT *, findings = 0 AS passed
FROM (
    SELECT check_name, layer, coalesce(layers[layer], 0)::BIGINT AS findings
    FROM (SELECT *, unnest(['bronze', 'silver']) AS layer FROM layered)
    UNION ALL SELECT 'check_int_date', 'bronze', count(*) FROM check_int_date
    UNION ALL SELECT 'check_product_category', 'bronze', count(*) FROM check_product_category
    UNION ALL SELECT 'check_unsold_products', 'bronze', count(*) FROM check_unsold_products
    UNION ALL SELECT 'check_sales_product', 'bronze', count(*) FROM check_sales_product
    UNION ALL SELECT 'check_sales_customer', 'bronze', count(*) FROM check_sales_customer
    UNION ALL SELECT 'check_demographics_customer', 'bronze', count(*) FROM check_demographics_customer
    UNION ALL SELECT 'check_location_customer', 'bronze', count(*) FROM check_location_customer
    UNION ALL SELECT 'check_customer_fanout', 'gold', count(*) FROM check_customer_fanout
    UNION ALL SELECT 'check_product_fanout', 'gold', count(*) FROM check_product_fanout
    UNION ALL SELECT 'check_fact_integrity', 'gold', count(*) FROM check_fact_integrity
)
