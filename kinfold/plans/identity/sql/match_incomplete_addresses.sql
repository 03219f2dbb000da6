WITH records AS (
    SELECT DISTINCT * FROM {{clean_identities}}
), whole AS (
    SELECT DISTINCT * EXCLUDE (source, id) FROM records WHERE is_complete
), counted AS (
    SELECT p.* EXCLUDE (is_complete), count(w.postcode) AS candidates, any_value(w) AS found
    FROM records AS p
    LEFT JOIN whole AS w
        ON w.fname = p.fname AND w.lname = p.lname
        AND coalesce(w.street_address = p.street_address, true) AND coalesce(w.district = p.district, true)
        AND coalesce(w.voivodship = p.voivodship, true) AND coalesce(w.postcode = p.postcode, true)
    WHERE NOT p.is_complete
        AND p.fname || p.lname || coalesce(p.street_address, p.district, p.voivodship, p.postcode) IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (found),
       CASE candidates WHEN 0 THEN 'unmatched' WHEN 1 THEN 'resolved' ELSE 'ambiguous' END AS status,
       CASE candidates WHEN 1 THEN found.street_address END AS full_street_address,
       CASE candidates WHEN 1 THEN found.district END AS full_district,
       CASE candidates WHEN 1 THEN found.voivodship END AS full_voivodship,
       CASE candidates WHEN 1 THEN found.postcode END AS full_postcode
FROM counted
