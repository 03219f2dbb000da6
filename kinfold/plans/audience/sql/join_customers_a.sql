SELECT custid, fname, lname, street_address, district, voivodship, postcode, preferred, sum_a
FROM {{exact_records}} JOIN {{net_spend}} ON source = 'A' AND id = custid
