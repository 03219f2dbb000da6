SELECT DISTINCT transid, transtype, transdate, custid, prodid, quantity, price, discount, returnid, reason
FROM (
    SELECT transid, custid, quantity, price, returnid,
           upper(replace(COLUMNS(['transtype', 'transdate', 'prodid', 'discount', 'reason']), 'ß', 'SS'))
    FROM a_transactions
)
