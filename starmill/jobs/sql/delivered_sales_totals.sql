-- The sales per category and country of the star that the loadable delivered lines make.
WITH loadable AS (
    SELECT file_name, [nullif(field, '') FOR field IN fields] AS f FROM judged_lines WHERE reason IS NULL
),
crm_cust_info (cst_id, cst_key, cst_firstname, cst_lastname, cst_material_status, cst_gndr, cst_create_date) AS (
    SELECT try(f[1]::BIGINT), f[2], f[3], f[4], f[5], f[6], try(f[7]::DATE)
    FROM loadable WHERE file_name = 'cust_info.csv'
),
crm_prd_info (prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt) AS (
    SELECT try(f[1]::BIGINT), f[2], f[3], try(f[4]::INT), f[5], try(f[6]::TIMESTAMP)
    FROM loadable WHERE file_name = 'prd_info.csv'
),
crm_sales_details AS (
    SELECT * FROM bronze_sales_rows
),
erp_cust_az12 (cid, bdate, gen) AS (
    SELECT f[1], try(f[2]::DATE), f[3] FROM loadable WHERE file_name = 'CUST_AZ12.csv'
),
erp_loc_a101 (cid, cntry) AS (
    SELECT f[1], f[2] FROM loadable WHERE file_name = 'LOC_A101.csv'
),
erp_px_cat_giv2 (id, cat, subcat, maintenance) AS (
    SELECT f[1], f[2], f[3], f[4] FROM loadable WHERE file_name = 'PX_CAT_G1V2.csv'
)
SELECT
    category,
    country,
    count(*) AS line_count,
    sum(quantity)::BIGINT AS total_items_sold,
    sum(sales_amount)::BIGINT AS total_revenue
FROM ${wide_sales}
GROUP BY ALL
