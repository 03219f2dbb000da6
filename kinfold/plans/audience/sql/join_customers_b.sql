SELECT custid, fname, lname, street_address, district, voivodship, postcode, sum_b
FROM (FROM {{exact_records}} WHERE source = 'B') RIGHT JOIN {{sum_purchases_b}} ON id = custid
