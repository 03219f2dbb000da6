SELECT transid, transtype, transdate, custid, prodid, quantity, price, discount, returnid, reason
FROM {{delivered_rows}}
WHERE feed = 'a_transaction_lines'
