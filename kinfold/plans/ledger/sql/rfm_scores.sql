SELECT *,
       (1 + 5 * (rank() OVER (shop ORDER BY recency_days DESC) - 1) // count(*) OVER shop)::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (shop ORDER BY purchase_days) - 1) // count(*) OVER shop)::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (shop ORDER BY spend) - 1) // count(*) OVER shop)::INTEGER AS spend_score
FROM {{buying_habits}}
WINDOW shop AS (PARTITION BY source)
