SELECT id, fname, lname, street_address, district, voivodship, postcode, est_income, own_or_rent
FROM {{exact_records}}
WHERE est_income > 50000
