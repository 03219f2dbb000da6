WITH balances AS (
    SELECT source, custid, received_on,
           sum(amount) OVER (PARTITION BY source, custid ORDER BY received_on) AS balance
    FROM {{ledger_entries}}
    WHERE custid IS NOT NULL
)
SELECT source, custid, min(received_on) AS alert_on, first(balance ORDER BY received_on) AS balance
FROM balances
WHERE balances.balance > 300000
GROUP BY source, custid
