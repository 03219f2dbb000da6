SELECT a_id, b_id, c_id, CASE WHEN a_id IS NOT NULL THEN 'A' WHEN b_id IS NOT NULL THEN 'B' ELSE 'C' END AS source
FROM {{match_identity_c}}
