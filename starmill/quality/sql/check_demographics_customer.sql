-- Demographic rows of an unknown customer number.
FROM (SELECT cid, regexp_replace(cid, '^[Nn][Aa][Ss]', '') AS clean_cid, bdate, gen FROM erp_cust_az12)
ANTI JOIN silver_customers ON cst_key = clean_cid
WHERE cid IS NOT NULL
