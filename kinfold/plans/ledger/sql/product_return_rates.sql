WITH booked AS (
    SELECT * REPLACE (upper(replace(reason, 'ß', 'SS')) AS reason) FROM {{ledger_entries}} WHERE source = 'A'
), products AS (
    SELECT prodid,
           coalesce(sum(quantity) FILTER (transtype = 'PUR'), 0)::BIGINT AS units_sold,
           coalesce(sum(quantity) FILTER (transtype = 'RET'), 0)::BIGINT AS units_returned,
           CASE WHEN units_sold > 0 THEN units_returned / units_sold END AS return_rate,
           sum(amount) AS net_amount
    FROM booked
    GROUP BY prodid
), reasons AS (
    SELECT prodid, reason AS top_reason FROM booked
    WHERE transtype = 'RET' AND reason <> ''
    GROUP BY prodid, reason
    QUALIFY row_number() OVER (PARTITION BY prodid ORDER BY count(*) DESC, reason) = 1
)
SELECT * FROM products LEFT JOIN reasons USING (prodid)
