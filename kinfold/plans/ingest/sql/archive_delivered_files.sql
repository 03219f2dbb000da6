WITH lines AS (
    SELECT 'a_customer_lines' AS feed, * FROM a_customer_lines
    UNION ALL SELECT 'a_transaction_lines', * FROM a_transaction_lines
    UNION ALL SELECT 'b_customer_lines', * FROM b_customer_lines
    UNION ALL SELECT 'b_transaction_lines', * FROM b_transaction_lines
), income_files AS (
    -- 307 bytes are 614 hexadecimal digits.
    SELECT file_name, max(received_on) AS received_on,
           regexp_extract_all(string_agg(hex(raw_bytes), '' ORDER BY line_id), '[0-9A-F]{1,614}') AS records
    FROM cust_info_records
    GROUP BY file_name
)
SELECT feed, file_name, row_number() OVER (PARTITION BY feed, file_name ORDER BY line_id) AS record_no,
       max(received_on) OVER (PARTITION BY feed, file_name) AS received_on, hex(raw_bytes) AS raw_hex
FROM lines
UNION ALL
SELECT 'cust_info_records', file_name, generate_subscripts(records, 1), received_on, unnest(records)
FROM income_files
