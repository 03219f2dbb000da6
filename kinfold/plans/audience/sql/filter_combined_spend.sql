SELECT * EXCLUDE (preferred, sum_a, sum_b) FROM {{matched_buyers}} WHERE purchases > 300000
