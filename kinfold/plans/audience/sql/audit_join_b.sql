SELECT count(DISTINCT totals.custid) AS total_rows, count(passing.custid) AS inner_rows,
       count(passing.custid) FILTER (passing.custid NOT IN (SELECT custid FROM b_customers))
           AS passing_without_customer,
       count(*) FILTER (totals.sum_b <= 300000) AS below_threshold,
       count(*) AS outer_rows, count(passing.custid) = count(*) AS counts_equal
FROM {{sum_purchases_b}} AS totals FULL JOIN {{filter_spend_b}} AS passing ON totals.custid = passing.custid
