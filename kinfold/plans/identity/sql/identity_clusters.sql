WITH RECURSIVE links AS MATERIALIZED {{account_links}},
reach(own_source, own_id, source, id) AS (
    SELECT source, id, source, id FROM {{stored_records}}
    UNION
    SELECT own_source, own_id, other_source, other_id FROM reach JOIN links USING (source, id)
)
SELECT own_source AS source, own_id AS id, min(reach.source) AS person_source,
       first(reach.id ORDER BY reach.source, reach.id) AS person_id, count(*) AS accounts
FROM reach
GROUP BY own_source, own_id
