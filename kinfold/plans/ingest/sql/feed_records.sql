-- Every record of the five feeds, decoded byte by byte in its feed's charset.
WITH archived AS (
    SELECT 'a_customer_lines' AS feed, 'ISO-8859-2' AS charset, * FROM a_customer_lines
    UNION ALL SELECT 'a_transaction_lines', 'ISO-8859-1', * FROM a_transaction_lines
    UNION ALL SELECT 'b_customer_lines', 'Windows-1250', * FROM b_customer_lines
    UNION ALL SELECT 'b_transaction_lines', 'ISO-8859-1', * FROM b_transaction_lines
    UNION ALL SELECT 'cust_info_records', 'ISO-8859-2 in IBM037', * FROM cust_info_records
)
SELECT feed, charset, line_id, file_name, received_on, raw_bytes,
       list_transform(regexp_extract_all(hex(raw_bytes), '..'), lambda pair: ('0x' || pair)::INTEGER) AS bytes,
       array_to_string(list_transform(bytes, lambda byte: chr(code_points[byte + 1])), '') AS decoded
FROM archived JOIN {{code_pages}} USING (charset)
