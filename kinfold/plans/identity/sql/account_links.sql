-- Every two accounts, in both directions, that have a complete identity in common.
WITH records AS (SELECT DISTINCT * FROM {{clean_identities}})
SELECT DISTINCT one.source, one.id, other.source AS other_source, other.id AS other_id
FROM records AS one JOIN records AS other USING (fname, lname, street_address, district, voivodship, postcode)
