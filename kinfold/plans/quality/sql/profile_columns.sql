WITH cells AS (
    FROM (SELECT 'a_customers' AS table_name, COLUMNS(*)::VARCHAR FROM a_customers)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
    UNION ALL FROM (SELECT 'a_transactions' AS table_name, COLUMNS(*)::VARCHAR FROM a_transactions)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
    UNION ALL FROM (SELECT 'b_customers' AS table_name, COLUMNS(*)::VARCHAR FROM b_customers)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
    UNION ALL FROM (SELECT 'b_transactions' AS table_name, COLUMNS(*)::VARCHAR FROM b_transactions)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
    UNION ALL FROM (SELECT 'cust_info' AS table_name, COLUMNS(*)::VARCHAR FROM cust_info)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
), listed AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text FROM information_schema.columns
    WHERE table_name IN ('a_customers', 'a_transactions', 'b_customers', 'b_transactions', 'cust_info')
)
SELECT table_name, column_name, count(present) AS row_count, count(present) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       CASE WHEN is_text THEN count(*) FILTER (trimmed = '') END AS blank_count,
       CASE WHEN is_text THEN count(*) FILTER (trimmed NOT IN ('', value)) END AS padded_count,
       CASE WHEN is_text THEN count(*) FILTER (upper(value) <> value) END AS lower_count,
       CASE WHEN is_text THEN max(length(value))::INTEGER END AS max_length
FROM listed
LEFT JOIN (SELECT *, true AS present, trim(value, {{white_space}}) AS trimmed FROM cells)
    USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
