SELECT count(DISTINCT totals.custid) AS total_rows, count(passing.custid) AS inner_rows,
       count(*) FILTER (totals.custid NOT IN (SELECT custid FROM a_customers)) AS without_customer,
       count(*) FILTER (totals.custid IN (SELECT custid FROM a_customers) AND totals.sum_a <= 300000)
           AS below_threshold,
       count(*) AS outer_rows, count(passing.custid) = count(*) AS counts_equal
FROM {{net_spend}} AS totals FULL JOIN {{filter_spend_a}} AS passing ON totals.custid = passing.custid
