-- levenshtein() counts bytes, so each pair's other letters first become ones that upper-case text lacks.
WITH records AS (
    SELECT DISTINCT source, id, postcode, [fname, lname, street_address] AS fields,
           regexp_replace(fname || lname || street_address, '[[:ascii:]]', '', 'g') AS wide
    FROM {{clean_records}}
    WHERE wide IS NOT NULL
), pairs AS (
    SELECT l.source AS left_source, l.id AS left_id, r.source AS right_source, r.id AS right_id,
           list_zip(l.fields, r.fields) AS compared, 'abcdefghijklmnopqrstuvwxyz' AS narrow,
           array_to_string(list_distinct(string_split(l.wide || r.wide, '')), '') AS wide
    FROM records AS l JOIN records AS r ON l.postcode = r.postcode AND l.source < r.source
)
SELECT left_source, left_id, right_source, right_id,
       min(list_sum(list_transform(compared, lambda field:
           levenshtein(translate(field[1], wide, narrow), translate(field[2], wide, narrow)))))::INTEGER AS distance
FROM pairs
GROUP BY ALL
HAVING distance <= 2
