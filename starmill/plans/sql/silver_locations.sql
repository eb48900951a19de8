-- Standardised ERP countries under CRM customer numbers.
SELECT
    translate(cid, '-', '') AS cid,
    coalesce(
        MAP {
            'DE': 'Germany', 'US': 'United States', 'USA': 'United States', 'UNITEDKINGDOM': 'United Kingdom', '': 'n/a'
        }[upper(bare)],
        if(bare ILIKE 'united%', regexp_replace(bare, 'united', 'United ', 'gi'), bare)
    ) AS cntry,
    TIMESTAMP '2025-01-01' AS dwh_create_date
FROM (SELECT cid, regexp_replace(cntry, '[ \t\n\r]', '', 'g') AS bare FROM erp_loc_a101)
