WITH decided AS (
    SELECT id, est_income, info_date,
           CASE WHEN est_income IS NULL THEN 'no_income'
                WHEN est_income <= 50000 THEN 'below_threshold'
                WHEN id IN (SELECT id FROM {{top_vips}}) THEN 'vip_removed'
                WHEN est_income > 85000 THEN 'vip_beyond_cap'
                ELSE 'earner' END AS decision
    FROM cust_info
)
SELECT *, decision IN ('vip_beyond_cap', 'earner') AS kept FROM decided
