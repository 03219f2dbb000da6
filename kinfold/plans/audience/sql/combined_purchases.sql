SELECT a_id, b_id, sum_a, sum_b, purchases FROM {{matched_buyers}}
