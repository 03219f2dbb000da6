SELECT id, fname, lname, street_address, district, voivodship, postcode, est_income, own_or_rent, info_date
FROM {{delivered_rows}}
WHERE feed = 'cust_info_records'
