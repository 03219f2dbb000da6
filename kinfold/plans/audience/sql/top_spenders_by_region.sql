WITH spenders AS (
    SELECT DISTINCT trim(voivodship, {{white_space}}) AS voivodship, a_id, b_id, purchases
    FROM {{filter_combined_spend}}
)
SELECT voivodship,
       row_number() OVER (PARTITION BY voivodship ORDER BY purchases DESC, a_id, b_id)::INTEGER AS spend_rank,
       a_id, b_id, purchases
FROM spenders
WHERE voivodship <> ''
QUALIFY spend_rank <= 10
