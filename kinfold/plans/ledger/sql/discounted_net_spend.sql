WITH priced AS (
    SELECT custid, amount,
           if(discount SIMILAR TO '0*([0-9]{1,2}|100)', try_cast(discount AS INTEGER), 0) AS percentage
    FROM {{ledger_entries}}
    WHERE source = 'A' AND custid IS NOT NULL
)
SELECT custid, sum(amount) AS sum_a, sum(round(amount * (100 - percentage) * 0.01, 2)) AS discounted_sum,
       sum_a > 300000 AND discounted_sum <= 300000 AS drops_out
FROM priced
GROUP BY custid
