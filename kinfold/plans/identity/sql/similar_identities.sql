-- All the pairs that the approximate search for near duplicates looks for.
WITH holders AS (
    SELECT DISTINCT source, id, fname || ' ' || lname || ' ' || street_address AS text
    FROM {{clean_records}}
    WHERE text IS NOT NULL
), gram_sets AS (
    SELECT text,
           list_distinct(list_transform(range(1, length(text) - 1), lambda start: substr(text, start, 3))) AS grams
    FROM (SELECT DISTINCT text FROM holders)
), grams AS (
    SELECT text, len(grams) AS size, unnest(grams) AS gram FROM gram_sets
), alike AS (
    SELECT l.text AS left_text, r.text AS right_text, count(*) / (l.size + r.size - count(*)) AS similarity
    FROM grams AS l JOIN grams AS r ON l.gram = r.gram AND l.text <> r.text
    GROUP BY l.text, r.text, l.size, r.size
    HAVING similarity >= 0.8
)
SELECT l.source AS left_source, l.id AS left_id, left_text, r.source AS right_source, r.id AS right_id,
       right_text, similarity
FROM alike JOIN holders AS l ON l.text = left_text JOIN holders AS r ON r.text = right_text
WHERE l.source < r.source
