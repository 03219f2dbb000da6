SELECT fname, lname, street_address, district, voivodship, postcode,
       count(*) FILTER (source = 'A') AS a_rows, count(*) FILTER (source = 'B') AS b_rows,
       count(*) FILTER (source = 'C') AS c_rows,
       greatest(a_rows, 1) * greatest(b_rows, 1) * greatest(c_rows, 1) AS joined_rows,
       '' IN (fname, lname, street_address, district, voivodship, postcode) AS has_blank
FROM {{exact_records}}
WHERE fname || lname || street_address || district || voivodship || postcode IS NOT NULL
GROUP BY fname, lname, street_address, district, voivodship, postcode
HAVING count(DISTINCT source) > 1 AND count(*) > count(DISTINCT source)
