WITH residents AS (
    FROM {{clean_records}} WHERE street_address || district || voivodship || postcode IS NOT NULL
), homes AS (
    SELECT street_address, district, voivodship, postcode,
           count(DISTINCT [fname, lname]) AS people, max(est_income) AS top_income
    FROM residents
    GROUP BY ALL
), shopping AS (
    SELECT street_address, district, voivodship, postcode, count(*) AS accounts, sum(spend) AS spend
    FROM (SELECT DISTINCT street_address, district, voivodship, postcode, source, id AS custid FROM residents)
    LEFT JOIN {{account_spend}} USING (source, custid)
    WHERE source <> 'C'
    GROUP BY ALL
)
SELECT street_address, district, voivodship, postcode, people, coalesce(accounts, 0) AS accounts,
       coalesce(spend, 0) AS purchases, top_income, coalesce(spend > 300000 OR top_income > 50000, false) AS qualifies
FROM homes LEFT JOIN shopping USING (street_address, district, voivodship, postcode)
