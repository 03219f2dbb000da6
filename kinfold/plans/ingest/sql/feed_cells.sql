-- One row per field of every non-empty record: its cell, its typed values, and any fault of the framing.
WITH matched AS (
    SELECT *,
           CASE separator
               WHEN '|' THEN regexp_extract_all(decoded || '|', '("(?:[^"]|"")*"|[^"|][^|]*|)\|', 1)
               WHEN ',' THEN regexp_extract_all(decoded || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
           END AS parts
    FROM {{feed_records}} JOIN {{feed_fields}} USING (feed)
    WHERE decoded <> ''
), cut AS (
    SELECT feed, line_id, file_name, received_on, place, field_name, separator,
           field_name IN ('id', 'transid', 'custid', 'quantity', 'price', 'est_income', 'returnid') AS is_number,
           CASE WHEN separator IS NULL THEN substr(decoded, start, width)
                WHEN parts[place] LIKE '"%' THEN replace(parts[place][2:-2], '""', '"')
                ELSE parts[place] END AS untrimmed,
           trim(untrimmed, {{white_space}}) AS trimmed,
           CASE WHEN feed = 'cust_info_records' AND len(bytes) <> 307 THEN 'record_length'
                WHEN list_sum(list_transform(parts, lambda part: length(part) + 1)) <> length(decoded) + 1
                    THEN 'quoting'
                WHEN len(parts) > fields THEN 'field_count' END AS framing_fault
    FROM matched
)
SELECT feed, line_id, file_name, received_on, place, field_name, is_number, framing_fault,
       CASE WHEN separator IS NULL THEN trimmed ELSE nullif(if(is_number, trimmed, untrimmed), '') END AS cell,
       CASE WHEN field_name = 'postcode' AND trimmed SIMILAR TO '[0-9]{1,5}' THEN lpad(trimmed, 5, '0')
            ELSE upper(replace(cell, 'ß', 'SS')) END AS text,
       CASE WHEN field_name = 'price' AND trimmed SIMILAR TO '[+-]?[0-9]+(\.[0-9]{1,2})?'
                THEN try_cast(trimmed AS DECIMAL(18, 2))::DECIMAL(38, 2)
            WHEN field_name = 'price' OR trimmed NOT SIMILAR TO '[+-]?[0-9]+' THEN NULL
            WHEN field_name = 'quantity' THEN try_cast(trimmed AS INTEGER)
            ELSE try_cast(trimmed AS BIGINT) END AS number
FROM cut
