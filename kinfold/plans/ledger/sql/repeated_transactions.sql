SELECT source, transid, count(*) AS copies,
       count(DISTINCT (custid, quantity, price, transtype)) > 1 AS conflicting,
       min(received_on) AS first_received, max(received_on) AS last_received, sum(amount) AS counted_amount,
       sum(amount) - first(amount ORDER BY received_on DESC, amount DESC) AS excess_amount
FROM {{ledger_entries}}
GROUP BY source, transid
HAVING count(*) > 1
