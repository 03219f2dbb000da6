WITH booked AS {{ledger_entries}},
steps(step_no, step_name, amount) AS (
    SELECT 1, 'purchases', sum(amount) FROM booked WHERE transtype = 'PUR'
    UNION ALL SELECT 2, 'net_of_returns', sum(amount) FROM booked
    UNION ALL SELECT 3, 'with_custid', sum(amount) FROM booked WHERE custid IS NOT NULL
    UNION ALL SELECT 4, 'with_customer', sum(amount) FROM booked
        WHERE custid IS NOT NULL AND (source = 'B' OR custid IN (SELECT custid FROM a_customers))
    UNION ALL SELECT 5, 'matched', sum(purchases) FROM {{matched_buyers}}
    UNION ALL SELECT 6, 'above_threshold', sum(purchases) FROM {{filter_combined_spend}}
    UNION ALL SELECT 7, 'audience', sum(purchases) FROM {{customer_audience}}
)
SELECT step_no, step_name, coalesce(amount, 0) AS total, total - lag(total) OVER (ORDER BY step_no) AS difference
FROM steps
