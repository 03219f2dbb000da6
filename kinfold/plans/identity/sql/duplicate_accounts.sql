SELECT source, id, min(other_id) AS keep_id, count(*) AS twins
FROM {{account_links}}
WHERE source = other_source AND id <> other_id
GROUP BY source, id
HAVING keep_id < id
