SELECT coalesce(a_id, b_id, c_id) AS id,
       CASE WHEN a_id IS NOT NULL THEN 'A' WHEN b_id IS NOT NULL THEN 'B' ELSE 'C' END AS source,
       fname, lname, street_address, district, voivodship, postcode,
       coalesce(nullif(preferred, ''), '2') AS preferred, est_income, coalesce(own_or_rent, 'U') AS own_or_rent,
       purchases
FROM {{match_identity_c}}
