SELECT source, custid, sum(amount) AS spend FROM {{ledger_entries}} WHERE custid IS NOT NULL GROUP BY ALL
