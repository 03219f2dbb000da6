-- The shop A customers whose income is predicted, with what is known of it.
WITH known AS (
    SELECT a.id AS custid, max(c.est_income) AS known_income
    FROM (FROM {{clean_records}} WHERE source = 'A') AS a
    LEFT JOIN (FROM {{clean_records}} WHERE est_income > 0) AS c
        USING (fname, lname, street_address, district, voivodship, postcode)
    GROUP BY a.id
)
SELECT custid,
       CASE WHEN known_income IS NULL THEN 'unknown' WHEN custid % 5 = 0 THEN 'test' ELSE 'train' END AS data_role,
       known_income
FROM known
