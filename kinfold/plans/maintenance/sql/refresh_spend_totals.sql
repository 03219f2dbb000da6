WITH added AS (
    SELECT source, custid, sum(if(transtype = 'RET', -price, price)::DECIMAL(28, 2) * quantity) AS amount
    FROM {{stream_ledger_ingest}}
    WHERE transtype IN ('PUR', 'RET') AND custid IS NOT NULL
    GROUP BY ALL
)
SELECT source, custid, coalesce(spend, 0) AS spend_before, coalesce(amount, 0) AS spend_added,
       spend_before + spend_added AS spend_after,
       CASE WHEN spend_before <= 300000 AND spend_after > 300000 THEN 'up'
            WHEN spend_before > 300000 AND spend_after <= 300000 THEN 'down'
            ELSE 'none' END AS crossing
FROM {{account_spend}} FULL JOIN added USING (source, custid)
