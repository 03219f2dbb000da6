SELECT source, transid, transtype, trans_day, custid, nullif(prodid, '') AS prodid, quantity, price, amount,
       received_on
FROM {{ledger_entries}}
