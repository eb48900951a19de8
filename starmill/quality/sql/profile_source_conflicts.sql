-- The pairs of CRM and ERP gender, with the one that wins.
SELECT DISTINCT cst_gndr, gen, if(cst_gndr = 'n/a' AND gen IS NOT NULL, gen, cst_gndr) AS new_gen
FROM silver_customers
LEFT JOIN silver_demographics ON cid = cst_key
ORDER BY ALL NULLS FIRST
