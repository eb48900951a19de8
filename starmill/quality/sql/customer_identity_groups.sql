-- The smallest id that each id reaches through shared customer numbers.
WITH RECURSIVE holds AS (
    SELECT DISTINCT cst_id, min(cst_id) OVER (PARTITION BY cst_key) AS first_id
    FROM crm_cust_info
    WHERE cst_id IS NOT NULL AND trim(cst_key, ' ') <> ''
),
links (near, far) AS (
    SELECT cst_id, first_id FROM holds UNION SELECT first_id, cst_id FROM holds
),
reaches (origin, cst_id) AS (
    SELECT DISTINCT cst_id, cst_id
    FROM crm_cust_info
    WHERE cst_id NOT IN (SELECT near FROM links WHERE far < near) AND cst_id IS NOT NULL
    UNION
    SELECT origin, far FROM reaches JOIN links ON near = cst_id
)
SELECT cst_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reaches
GROUP BY cst_id
