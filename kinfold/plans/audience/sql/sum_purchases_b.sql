SELECT custid, coalesce(sum(price::DECIMAL(28, 2) * quantity), 0) AS sum_b
FROM b_transactions
WHERE custid IS NOT NULL
GROUP BY custid
