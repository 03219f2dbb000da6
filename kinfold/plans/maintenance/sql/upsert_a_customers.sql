WITH latest AS (FROM {{latest_customer_lines}} WHERE feed = 'a_customer_lines')
SELECT * EXCLUDE (feed, received_on),
       if(custid IN (SELECT custid FROM a_customers), 'replaced', 'inserted') AS merge_action,
       received_on AS updated_on
FROM latest
UNION ALL
SELECT id, fname, lname, street_address, district, voivodship, postcode, preferred, 'kept', NULL
FROM {{exact_records}}
WHERE source = 'A' AND id NOT IN (SELECT custid FROM latest)
