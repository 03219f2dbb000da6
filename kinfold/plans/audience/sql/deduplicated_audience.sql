WITH cleaned AS (
    SELECT nullif(trim(regexp_replace(
               COLUMNS(['fname', 'lname', 'street_address', 'district', 'voivodship', 'postcode']),
               '[' || {{white_space}} || ']+', ' ', 'g'), ' '), ''),
           source, id, preferred, est_income, purchases
    FROM {{customer_audience}}
)
SELECT fname, lname, street_address, district, voivodship, postcode, min(c.source) AS source,
       first(c.id ORDER BY c.source, c.id) AS id, min(preferred) AS preferred, max(est_income) AS est_income,
       max(purchases) AS purchases, count(*) AS merged_rows
FROM cleaned AS c
WHERE fname || lname || street_address || district || voivodship || postcode IS NOT NULL
GROUP BY ALL
