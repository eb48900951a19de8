-- The keys of the customer dimension, followed by one for each new id of the delta.
SELECT customer_key, customer_id, false AS is_new FROM dim_customers
UNION ALL
SELECT (SELECT count(*) FROM dim_customers) + row_number() OVER (ORDER BY cst_id), cst_id, true
FROM (SELECT cst_id FROM crm_cust_delta WHERE cst_id IS NOT NULL EXCEPT SELECT customer_id FROM dim_customers)
