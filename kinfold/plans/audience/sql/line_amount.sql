SELECT source, transid, custid, quantity, price, coalesce(price::DECIMAL(28, 2) * quantity, 0) AS amount
FROM (SELECT 'A' AS source, * FROM a_transactions UNION ALL BY NAME SELECT 'B' AS source, * FROM b_transactions)
