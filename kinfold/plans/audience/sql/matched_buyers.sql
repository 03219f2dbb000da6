SELECT a.custid AS a_id, b.custid AS b_id, fname, lname, street_address, district, voivodship, postcode, preferred,
       coalesce(a.sum_a, 0) AS sum_a, coalesce(b.sum_b, 0) AS sum_b,
       coalesce(a.sum_a, 0) + coalesce(b.sum_b, 0) AS purchases
FROM {{join_customers_a}} AS a
FULL JOIN {{join_customers_b}} AS b USING (fname, lname, street_address, district, voivodship, postcode)
