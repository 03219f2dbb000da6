-- The customer rows of all three sources as stored.
SELECT 'A' AS source, * RENAME (custid AS id) FROM a_customers
UNION ALL BY NAME SELECT 'B' AS source, * RENAME (custid AS id) FROM b_customers
UNION ALL BY NAME SELECT 'C' AS source, * FROM cust_info
