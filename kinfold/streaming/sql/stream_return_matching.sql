WITH counting AS (FROM {{ledger_entries}} WHERE source = 'A' AND received_on - trans_day BETWEEN 0 AND 30)
SELECT DISTINCT r.transid AS return_transid, p.transid AS purchase_transid, p.custid,
       p.trans_day AS purchase_day, r.trans_day AS return_day
FROM counting AS r JOIN counting AS p ON r.returnid = p.transid AND r.custid = p.custid
WHERE r.transtype = 'RET' AND p.transtype = 'PUR' AND r.trans_day - p.trans_day BETWEEN 0 AND 30
