-- Each distinct inconsistent triple beside its repair.
SELECT
    *,
    coalesce(sls_quantity * abs(old_sls_price::BIGINT), if(old_sls_sales > 0, old_sls_sales, NULL)) AS sls_sales,
    if(old_sls_price > 0, old_sls_price, old_sls_sales::BIGINT // nullif(sls_quantity, 0)) AS sls_price
FROM (
    SELECT DISTINCT sls_sales::INT AS old_sls_sales, sls_quantity, sls_price::INT AS old_sls_price
    FROM check_sales_consistency
    WHERE layer = 'bronze'
)
ORDER BY sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST
