WITH verdicts AS (
    SELECT if(a_custid IS NULL, 'B', 'A') AS left_source, coalesce(a_custid, b_custid) AS left_id,
           if(c_id IS NULL, 'B', 'C') AS right_source, coalesce(c_id, b_custid) AS right_id,
           last(same_person ORDER BY reviewed_on, review_id) AS same_person
    FROM match_reviews
    WHERE same_person IS NOT NULL AND list_count([a_custid, b_custid, c_id]) = 2
    GROUP BY ALL
), people AS MATERIALIZED {{identity_clusters}},
links AS (
    SELECT 'relaxed' AS match_rule, left_source, left_id, right_source, right_id, true AS linked
    FROM {{match_relaxed_identities}}
    UNION
    SELECT 'fuzzy', left_source, left_id, right_source, right_id, true FROM {{match_fuzzy_identities}}
    UNION
    SELECT 'exact', one.source, one.id, other.source, other.id, true
    FROM {{exact_records}} AS one
    JOIN {{exact_records}} AS other USING (fname, lname, street_address, district, voivodship, postcode)
    UNION
    SELECT 'clustered', one.source, one.id, other.source, other.id, true
    FROM people AS one JOIN people AS other USING (person_source, person_id)
)
SELECT match_rule,
       count(*) FILTER (linked AND same_person) AS true_links,
       count(*) FILTER (linked AND NOT same_person) AS false_links,
       count(*) FILTER (linked IS NULL AND same_person) AS missed_links,
       count(*) FILTER (linked IS NULL AND NOT same_person) AS true_rejects,
       true_links / nullif(true_links + false_links, 0) AS link_precision,
       true_links / nullif(true_links + missed_links, 0) AS link_recall
FROM (SELECT unnest(['exact', 'relaxed', 'fuzzy', 'clustered']) AS match_rule)
LEFT JOIN verdicts ON true
LEFT JOIN links USING (match_rule, left_source, left_id, right_source, right_id)
GROUP BY match_rule
