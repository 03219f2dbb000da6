SELECT row_number() OVER (
           ORDER BY est_income DESC, id, fname, lname, street_address, district, voivodship, postcode
       )::INTEGER AS vip_rank, * EXCLUDE (own_or_rent)
FROM {{filter_vip_candidates}}
QUALIFY vip_rank <= 200
