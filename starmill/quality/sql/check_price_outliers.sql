-- Clean lines whose positive price is over five times, or under a fifth of, the lower median of the product's.
SELECT * FROM (
    SELECT
        sls_ord_num,
        sls_prd_key,
        sls_order_dt,
        sls_quantity,
        sls_price,
        quantile_disc(sls_price, 0.5) OVER product AS usual_price
    FROM silver_sales
    WHERE sls_price > 0 AND sls_prd_key IS NOT NULL
    WINDOW product AS (PARTITION BY sls_prd_key)
)
WHERE sls_price > 5 * usual_price OR 5 * sls_price < usual_price
