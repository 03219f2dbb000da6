SELECT source, id, fname, lname, street_address, district, voivodship, postcode, is_complete
FROM {{clean_records}}
