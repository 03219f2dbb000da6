WITH estimates AS (
    SELECT id, info_date, est_income, upper(replace(own_or_rent, 'ß', 'SS')) AS own_or_rent FROM cust_info
    UNION ALL SELECT id, info_date, est_income, own_or_rent FROM {{scan_ebcdic_records}}
), daily AS (
    SELECT id, try_cast(info_date AS DATE) AS valid_from, est_income, own_or_rent
    FROM estimates
    WHERE info_date SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND info_date >= '0001' AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, info_date ORDER BY est_income DESC NULLS LAST, own_or_rent DESC) = 1
), starts AS (
    FROM daily
    WINDOW days AS (PARTITION BY id ORDER BY valid_from)
    QUALIFY est_income IS DISTINCT FROM lag(est_income) OVER days
        OR own_or_rent IS DISTINCT FROM lag(own_or_rent) OVER days
)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to,
       est_income, own_or_rent, valid_to IS NULL AS is_current
FROM starts
