-- Location rows of an unknown customer number.
FROM (SELECT cid, translate(cid, '-', '') AS clean_cid, cntry FROM erp_loc_a101)
ANTI JOIN silver_customers ON cst_key = clean_cid
WHERE cid IS NOT NULL
