SELECT a_id, b_id, c_id, coalesce(a_id, b_id, c_id) AS id FROM {{match_identity_c}}
