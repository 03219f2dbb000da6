WITH a_customers AS MATERIALIZED {{scan_fixed_width_customers}},
     a_transactions AS MATERIALIZED {{scan_fixed_width_transactions}},
     b_customers AS MATERIALIZED {{scan_pipe_customers}},
     b_transactions AS MATERIALIZED {{scan_csv_transactions}},
     cust_info AS MATERIALIZED {{scan_ebcdic_records}}
SELECT question, answer::DECIMAL(38, 2) AS answer, source, id, fname, lname
FROM (
    SELECT question, est_income AS answer, if(id IS NULL, NULL, 'C') AS source, id, fname, lname
    FROM (SELECT 'top_income' AS question) LEFT JOIN {{top_income}} ON true
    UNION ALL BY NAME
    SELECT question, purchases AS answer,
           CASE WHEN a_id IS NOT NULL THEN 'A' WHEN b_id IS NOT NULL THEN 'B' END AS source,
           coalesce(a_id, b_id) AS id, fname, lname
    FROM (SELECT 'top_spender' AS question) LEFT JOIN {{top_spender}} ON true
    UNION ALL BY NAME
    SELECT unnest(['a_inner_rows', 'a_outer_rows']) AS question, unnest([inner_rows, outer_rows]) AS answer
    FROM {{audit_join_a}}
    UNION ALL BY NAME
    SELECT unnest(['b_inner_rows', 'b_outer_rows']) AS question, unnest([inner_rows, outer_rows]) AS answer
    FROM {{audit_join_b}}
    UNION ALL BY NAME
    SELECT 'vip_rows' AS question, count(*) AS answer FROM {{top_vips}}
    UNION ALL BY NAME
    SELECT 'audience_rows' AS question, count(*) AS answer FROM {{customer_audience}}
)
