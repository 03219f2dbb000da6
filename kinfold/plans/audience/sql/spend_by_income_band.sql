WITH people AS (
    SELECT max(est_income) AS income, max(purchases) AS spend
    FROM {{exact_records}}
    LEFT JOIN {{match_identity_ab}} USING (fname, lname, street_address, district, voivodship, postcode)
    WHERE est_income IS NOT NULL AND '' NOT IN (fname, lname, street_address, district, voivodship, postcode)
    GROUP BY fname, lname, street_address, district, voivodship, postcode
), banded AS (
    SELECT *, (1 + 10 * (rank() OVER (ORDER BY income) - 1) // count(*) OVER ())::INTEGER AS income_band FROM people
)
SELECT income_band, count(*) AS people, count(spend) AS buyers, count(*) FILTER (spend > 300000) AS spenders,
       min(income) AS min_income, max(income) AS max_income, coalesce(sum(spend), 0) AS total_spend
FROM banded
GROUP BY income_band
