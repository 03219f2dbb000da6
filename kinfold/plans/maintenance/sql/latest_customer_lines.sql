-- Each delivered customer's last good line.
SELECT feed, custid, fname, lname, street_address, district, voivodship, postcode, preferred, received_on
FROM {{delivered_rows}}
WHERE feed LIKE '%customer%'
QUALIFY row_number() OVER (PARTITION BY feed, custid ORDER BY received_on DESC, line_id DESC) = 1
