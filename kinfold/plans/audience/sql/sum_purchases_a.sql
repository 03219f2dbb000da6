SELECT custid, coalesce(sum(price::DECIMAL(28, 2) * quantity), 0) AS bought
FROM a_transactions
WHERE upper(transtype) = 'PUR' AND custid IS NOT NULL
GROUP BY custid
