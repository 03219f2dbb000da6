SELECT a_id, b_id, id AS c_id, fname, lname, street_address, district, voivodship, postcode,
       preferred, est_income, own_or_rent, purchases
FROM (FROM {{matched_buyers}} WHERE purchases > 300000)
FULL JOIN {{anti_join_vip}} USING (fname, lname, street_address, district, voivodship, postcode)
