WITH judged AS (
    SELECT *,
           len(list_filter(bytes, lambda byte: hex(byte) IN ('A1', 'A6', 'AC', 'B1', 'B6', 'BC'))) AS iso,
           len(list_filter(bytes, lambda byte: hex(byte) IN ('A5', '8C', '8F', 'B9', '9C', '9F'))) AS windows,
           CASE WHEN try(decode(raw_bytes)) IS NOT NULL AND list_has_any(bytes, [195, 196, 197]) THEN 'UTF-8'
                WHEN iso > windows THEN 'ISO-8859-2'
                WHEN windows > iso THEN 'Windows-1250'
                ELSE charset END AS found_charset
    FROM {{feed_records}}
    WHERE feed LIKE '%customer%'
)
SELECT feed, line_id, found_charset,
       CASE WHEN found_charset = 'UTF-8' THEN try(decode(raw_bytes))
            ELSE array_to_string(list_transform(bytes, lambda byte: chr(code_points[byte + 1])), '')
       END AS repaired
FROM judged LEFT JOIN {{code_pages}} AS page ON page.charset = found_charset
WHERE found_charset <> judged.charset
