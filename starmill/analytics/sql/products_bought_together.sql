-- Product pairs that share at least two orders, with their lift.
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY sls_prd_key) AS orders
    FROM (SELECT DISTINCT sls_ord_num, sls_prd_key FROM crm_sales_details)
    WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
)
SELECT
    a.sls_prd_key AS product_a,
    b.sls_prd_key AS product_b,
    count(*) AS orders_together,
    count(*) * (SELECT count(DISTINCT sls_ord_num) FROM items) / (a.orders * b.orders) AS lift
FROM items AS a
JOIN items AS b ON a.sls_ord_num = b.sls_ord_num AND a.sls_prd_key < b.sls_prd_key
GROUP BY product_a, product_b, a.orders, b.orders
HAVING count(*) >= 2
