SELECT source, custid, (DATE '2024-01-01' - max(trans_day) FILTER (transtype = 'PUR'))::INTEGER AS recency_days,
       count(DISTINCT trans_day) FILTER (transtype = 'PUR') AS purchase_days, sum(amount) AS spend
FROM {{ledger_entries}}
WHERE custid IS NOT NULL AND trans_day < DATE '2024-01-01'
GROUP BY source, custid
HAVING purchase_days > 0
