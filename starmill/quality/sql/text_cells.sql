-- One row per value of the checked and profiled text columns, in both layers.
FROM (
    SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, cst_firstname, cst_lastname, cst_material_status, cst_gndr
    FROM crm_cust_info
    UNION ALL
    SELECT 'silver', 'crm_cust_info', cst_firstname, cst_lastname, cst_material_status, cst_gndr FROM silver_customers
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (cst_firstname, cst_lastname, cst_material_status, cst_gndr))
UNION ALL
FROM (
    SELECT 'bronze' AS layer, 'crm_prd_info' AS table_name, prd_nm, prd_line FROM crm_prd_info
    UNION ALL SELECT 'silver', 'crm_prd_info', prd_nm, prd_line FROM silver_products
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (prd_nm, prd_line))
UNION ALL
FROM (
    SELECT 'bronze' AS layer, 'erp_px_cat_giv2' AS table_name, id, cat, subcat, maintenance FROM erp_px_cat_giv2
    UNION ALL SELECT 'silver', 'erp_px_cat_giv2', id, cat, subcat, maintenance FROM silver_categories
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (id, cat, subcat, maintenance))
UNION ALL SELECT 'bronze', 'erp_cust_az12', 'gen', gen FROM erp_cust_az12
UNION ALL SELECT 'silver', 'erp_cust_az12', 'gen', gen FROM silver_demographics
UNION ALL SELECT 'bronze', 'erp_loc_a101', 'cntry', cntry FROM erp_loc_a101
UNION ALL SELECT 'silver', 'erp_loc_a101', 'cntry', cntry FROM silver_locations
