SELECT d.custid, if(count(s.id) = 0, 'new', 'changed') AS change_kind,
       CASE WHEN count(s.id) > 0 THEN concat_ws(',',
           if(bool_and(s.fname IS DISTINCT FROM d.fname), 'fname', NULL),
           if(bool_and(s.lname IS DISTINCT FROM d.lname), 'lname', NULL),
           if(bool_and(s.street_address IS DISTINCT FROM d.street_address), 'street_address', NULL),
           if(bool_and(s.district IS DISTINCT FROM d.district), 'district', NULL),
           if(bool_and(s.voivodship IS DISTINCT FROM d.voivodship), 'voivodship', NULL),
           if(bool_and(s.postcode IS DISTINCT FROM d.postcode), 'postcode', NULL)) END AS changed_columns,
       d.fname, d.lname, d.street_address, d.district, d.voivodship, d.postcode
FROM {{latest_customer_lines}} AS d LEFT JOIN (FROM {{exact_records}} WHERE source = 'B') AS s ON s.id = d.custid
WHERE feed = 'b_customer_lines'
GROUP BY ALL
HAVING count(s.id) = 0 OR bool_and(
    [s.fname, s.lname, s.street_address, s.district, s.voivodship, s.postcode]
    IS DISTINCT FROM [d.fname, d.lname, d.street_address, d.district, d.voivodship, d.postcode])
