SELECT custid, fname, lname, street_address, district, voivodship, postcode, preferred
FROM {{delivered_rows}}
WHERE feed = 'a_customer_lines'
