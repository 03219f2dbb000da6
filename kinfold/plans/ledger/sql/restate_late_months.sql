SELECT source, date_trunc('month', trans_day)::DATE AS month_start, count(*) AS entries,
       count(*) FILTER (late) AS late_entries,
       sum(if(late, 0, amount)) AS reported_amount, sum(if(late, amount, 0)) AS late_amount,
       sum(amount) AS restated_amount, max(received_on) AS settled_on
FROM (SELECT *, received_on > last_day(trans_day) AS late FROM {{ledger_entries}})
WHERE trans_day IS NOT NULL
GROUP BY ALL
