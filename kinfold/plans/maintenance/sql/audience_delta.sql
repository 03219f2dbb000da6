WITH new_a AS MATERIALIZED {{scan_fixed_width_customers}},
new_b AS MATERIALIZED {{scan_pipe_customers}},
new_c AS MATERIALIZED {{scan_ebcdic_records}},
all_a AS (FROM a_customers WHERE custid NOT IN (SELECT custid FROM new_a) UNION ALL FROM new_a),
all_b AS (FROM b_customers WHERE custid NOT IN (SELECT custid FROM new_b) UNION ALL FROM new_b),
all_c AS (FROM cust_info WHERE id NOT IN (SELECT id FROM new_c) UNION ALL FROM new_c),
ledger_a AS MATERIALIZED (FROM a_transactions UNION ALL BY NAME FROM {{scan_fixed_width_transactions}}),
ledger_b AS MATERIALIZED (FROM b_transactions UNION ALL BY NAME FROM {{scan_csv_transactions}}),
members AS (
    SELECT true AS is_old, * FROM {{customer_audience}}
    UNION ALL (
        WITH a_customers AS (FROM all_a), b_customers AS (FROM all_b), cust_info AS (FROM all_c),
             a_transactions AS (FROM ledger_a), b_transactions AS (FROM ledger_b)
        SELECT false, * FROM {{customer_audience}}
    )
), summaries AS (
    SELECT source, id, count(*) FILTER (is_old) AS rows_before, count(*) FILTER (NOT is_old) AS rows_after,
           max(purchases) FILTER (is_old) AS purchases_before, max(purchases) FILTER (NOT is_old) AS purchases_after,
           max(est_income) FILTER (is_old) AS income_before, max(est_income) FILTER (NOT is_old) AS income_after
    FROM members
    GROUP BY source, id
)
SELECT source, id,
       CASE WHEN rows_before = 0 THEN 'entered' WHEN rows_after = 0 THEN 'left' ELSE 'changed' END AS change_kind,
       * EXCLUDE (source, id)
FROM summaries
WHERE rows_before <> rows_after OR purchases_before IS DISTINCT FROM purchases_after
    OR income_before IS DISTINCT FROM income_after
