SELECT transid, transtype, custid, quantity, price FROM {{ledger_entries}} WHERE source = 'A'
