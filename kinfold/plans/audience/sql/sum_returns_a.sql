SELECT custid, coalesce(sum(price::DECIMAL(28, 2) * quantity), 0) AS returned
FROM a_transactions
WHERE upper(transtype) = 'RET' AND custid IS NOT NULL
GROUP BY custid
