-- Raw product versions of an unlisted category.
FROM (SELECT prd_id, prd_key, translate(prd_key[1:5], '-', '_') AS cat_id, prd_nm FROM crm_prd_info)
ANTI JOIN erp_px_cat_giv2 ON id = cat_id
WHERE prd_key IS NOT NULL
