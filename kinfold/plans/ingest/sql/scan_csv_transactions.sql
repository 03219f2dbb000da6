SELECT transid, prodid, price, quantity, transdate, custid
FROM {{delivered_rows}}
WHERE feed = 'b_transaction_lines'
