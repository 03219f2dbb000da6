WITH placed AS (
    SELECT coalesce(trim(voivodship, {{white_space}}), '') AS province,
           coalesce(trim(district, {{white_space}}), '') AS county, purchases AS spend, est_income
    FROM {{customer_audience}}
)
SELECT CASE grouping(province, county) WHEN 0 THEN 'district' WHEN 1 THEN 'voivodship' ELSE 'total' END AS region_level,
       coalesce(province, '') AS voivodship, coalesce(county, '') AS district, count(*) AS members,
       count(*) FILTER (est_income IS NULL) AS by_spend, count(*) FILTER (spend IS NULL) AS by_income,
       count(*) FILTER (spend IS NOT NULL AND est_income IS NOT NULL) AS by_both,
       coalesce(sum(spend), 0) AS purchases, avg(est_income) AS mean_income
FROM placed
GROUP BY ROLLUP (province, county)
