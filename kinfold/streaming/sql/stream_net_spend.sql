SELECT source, custid, count(*) AS entries, sum(amount) AS spend, max(received_on) AS last_received,
       sum(amount) > 300000 AS qualifies
FROM {{ledger_entries}}
WHERE custid IS NOT NULL
GROUP BY source, custid
