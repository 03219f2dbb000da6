-- Every non-empty record with its values by field name and, if it is bad, the reason.
WITH gathered AS (
    SELECT feed, line_id, file_name, received_on, framing_fault,
           map(list(field_name ORDER BY place), list(text ORDER BY place)) AS texts,
           map(list(field_name ORDER BY place), list(number ORDER BY place)) AS numbers,
           min(field_name) FILTER (place = 1 AND coalesce(cell, '') = '') AS missing,
           arg_min(field_name, place)
               FILTER (is_number AND field_name <> 'returnid' AND cell <> '' AND number IS NULL) AS malformed
    FROM {{feed_cells}}
    GROUP BY ALL
)
SELECT feed, line_id, file_name, received_on, texts, numbers,
       CASE WHEN framing_fault IS NOT NULL THEN framing_fault
            WHEN missing IS NOT NULL THEN 'missing_id'
            WHEN malformed IS NOT NULL THEN 'bad_number' END AS fault,
       CASE WHEN framing_fault IS NULL THEN coalesce(missing, malformed) END AS field_name
FROM gathered
