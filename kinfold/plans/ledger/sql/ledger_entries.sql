-- Both shops' purchases and returns, with real dates and signed amounts.
WITH both_shops AS (
    SELECT 'A' AS source, * REPLACE (upper(transtype) AS transtype),
           CASE WHEN transdate SIMILAR TO '[0-9]{6}' THEN try_strptime('20' || transdate, '%Y%m%d')::DATE
           END AS trans_day
    FROM a_transactions
    UNION ALL BY NAME
    SELECT 'B' AS source, 'PUR' AS transtype, *,
           CASE WHEN transdate SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND transdate >= '0001'
                THEN try_cast(transdate AS DATE) END AS trans_day
    FROM b_transactions
)
SELECT * REPLACE (upper(replace(prodid, 'ß', 'SS')) AS prodid),
       coalesce(if(transtype = 'RET', -price, price)::DECIMAL(28, 2) * quantity, 0) AS amount
FROM both_shops
WHERE transtype IN ('PUR', 'RET')
