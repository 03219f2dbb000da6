SELECT * FROM {{filter_combined_spend}}
ORDER BY purchases DESC, a_id, b_id, fname, lname, street_address, district, voivodship, postcode
LIMIT 1
