-- Listed categories and the unlisted ids that products use, numbered.
SELECT
    row_number() OVER (
        ORDER BY category_id, category NULLS FIRST, subcategory NULLS FIRST, maintenance NULLS FIRST
    ) AS category_key,
    *
FROM (
    SELECT id AS category_id, cat AS category, subcat AS subcategory, maintenance FROM silver_categories
    UNION
    SELECT cat_id, NULL, NULL, NULL FROM silver_products ANTI JOIN silver_categories ON id = cat_id
)
WHERE category_id IS NOT NULL
