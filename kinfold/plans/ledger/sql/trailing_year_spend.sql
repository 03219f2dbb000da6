WITH months AS (
    SELECT source, custid, date_trunc('month', trans_day)::DATE AS month_start, sum(amount) AS spend
    FROM {{ledger_entries}}
    WHERE custid IS NOT NULL AND trans_day IS NOT NULL
    GROUP BY ALL
)
SELECT source, custid, this.month_start, this.spend AS month_spend,
       sum(past.spend) FILTER (past.month_start >= this.month_start - INTERVAL 11 MONTH) AS trailing_spend,
       sum(past.spend) AS lifetime_spend, trailing_spend > 300000 AS qualifies
FROM months AS this JOIN months AS past USING (source, custid)
WHERE past.month_start <= this.month_start
GROUP BY source, custid, this.month_start, this.spend
