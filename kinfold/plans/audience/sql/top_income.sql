SELECT * EXCLUDE (own_or_rent) FROM {{anti_join_vip}}
ORDER BY est_income DESC, id, fname, lname, street_address, district, voivodship, postcode
LIMIT 1
