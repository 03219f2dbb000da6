-- The accounts whose future spend is predicted, with how it turned out.
SELECT source, custid, if(custid % 5 = 0, 'test', 'train') AS data_role,
       sum(amount) FILTER (received_on < DATE '2023-01-01') AS early_spend, sum(amount) > 300000 AS passed
FROM {{ledger_entries}}
WHERE custid IS NOT NULL
GROUP BY source, custid
HAVING early_spend <= 300000
