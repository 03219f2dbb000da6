SELECT source, custid, count(*) AS entries, sum(amount) AS spend,
       min(trans_day) AS first_day, max(trans_day) AS last_day,
       source = 'B' AND sum(amount) > 300000 AS reaches_audience
FROM {{ledger_entries}} ANTI JOIN (SELECT source, id AS custid FROM {{stored_records}}) USING (source, custid)
WHERE custid IS NOT NULL
GROUP BY source, custid
