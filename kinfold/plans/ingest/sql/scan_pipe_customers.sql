SELECT custid, fname, lname, street_address, district, voivodship, postcode
FROM {{delivered_rows}}
WHERE feed = 'b_customer_lines'
