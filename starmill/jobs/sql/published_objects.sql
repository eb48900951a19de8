-- The tables and views of the three layers, with their sizes.
SELECT * FROM (
    VALUES
        ('bronze', 'crm_cust_info', 'table', (SELECT count(*) FROM crm_cust_info)),
        ('bronze', 'crm_prd_info', 'table', (SELECT count(*) FROM crm_prd_info)),
        ('bronze', 'crm_sales_details', 'table', (SELECT count(*) FROM crm_sales_details)),
        ('bronze', 'erp_cust_az12', 'table', (SELECT count(*) FROM erp_cust_az12)),
        ('bronze', 'erp_loc_a101', 'table', (SELECT count(*) FROM erp_loc_a101)),
        ('bronze', 'erp_px_cat_giv2', 'table', (SELECT count(*) FROM erp_px_cat_giv2)),
        ('silver', 'crm_cust_info', 'table', (SELECT count(*) FROM silver_customers)),
        ('silver', 'crm_prd_info', 'table', (SELECT count(*) FROM silver_products)),
        ('silver', 'crm_sales_details', 'table', (SELECT count(*) FROM silver_sales)),
        ('silver', 'erp_cust_az12', 'table', (SELECT count(*) FROM silver_demographics)),
        ('silver', 'erp_loc_a101', 'table', (SELECT count(*) FROM silver_locations)),
        ('silver', 'erp_px_cat_giv2', 'table', (SELECT count(*) FROM silver_categories)),
        ('gold', 'dim_customers', 'view', (SELECT count(*) FROM dim_customers)),
        ('gold', 'dim_products', 'view', (SELECT count(*) FROM dim_products)),
        ('gold', 'fact_sales', 'view', (SELECT count(*) FROM fact_sales))
) AS objects (layer, table_name, kind, row_count)
