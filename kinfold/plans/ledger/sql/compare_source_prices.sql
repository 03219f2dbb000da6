WITH medians AS (
    SELECT source, prodid, count(*) AS sales, list(price ORDER BY price)[(count(*) + 1) // 2] AS median
    FROM {{ledger_entries}}
    WHERE transtype = 'PUR' AND price > 0 AND prodid <> ''
    GROUP BY source, prodid
)
SELECT prodid, a.sales AS a_rows, b.sales AS b_rows, a.median AS a_median, b.median AS b_median,
       b.median::DOUBLE / a.median::DOUBLE AS price_ratio,
       a.median > b.median::DECIMAL(28, 2) * 10 OR b.median > a.median::DECIMAL(28, 2) * 10 AS suspect
FROM medians AS a JOIN medians AS b USING (prodid)
WHERE a.source = 'A' AND b.source = 'B'
