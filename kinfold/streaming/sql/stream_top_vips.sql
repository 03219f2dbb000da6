WITH latest AS (
    SELECT id, est_income, info_day AS estimated_on FROM {{exact_records}}
    WHERE est_income IS NOT NULL AND info_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY info_day DESC, est_income DESC) = 1
)
SELECT row_number() OVER (ORDER BY est_income DESC, id)::INTEGER AS vip_rank, *
FROM latest
WHERE est_income > 85000
QUALIFY vip_rank <= 200
