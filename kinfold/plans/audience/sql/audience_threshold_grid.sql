WITH campaigns AS (
    SELECT cell AS campaign_id, (cell // 20 + 1) * 10000 AS income_threshold,
           (cell % 20 + 1) * 50000 AS transaction_threshold, 85000 AS vip_income, 200 AS max_reject
    FROM range(400) AS grid(cell)
)
SELECT income_threshold, transaction_threshold, count(source) AS members, count(*) FILTER (source = 'A') AS from_a,
       count(*) FILTER (source = 'B') AS from_b, count(*) FILTER (source = 'C') AS from_c
FROM campaigns LEFT JOIN {{campaign_audiences}} USING (campaign_id)
GROUP BY ALL
