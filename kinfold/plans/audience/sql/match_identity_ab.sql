SELECT * EXCLUDE (preferred), purchases > 300000 AND sum_a <= 300000 AND sum_b <= 300000 AS only_combined
FROM {{matched_buyers}}
