SELECT source, trans_day, count(*) AS entries, sum(if(transtype = 'PUR', amount, 0)) AS bought,
       sum(if(transtype = 'RET', -amount, 0)) AS returned, bought - returned AS net_amount
FROM {{ledger_entries}}
WHERE received_on - trans_day BETWEEN 0 AND 7
GROUP BY source, trans_day
