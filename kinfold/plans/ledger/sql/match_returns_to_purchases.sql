WITH kept AS (
    SELECT * FROM {{ledger_entries}}
    WHERE source = 'A'
    QUALIFY row_number() OVER (
        PARTITION BY transtype, transid
        ORDER BY received_on DESC, quantity DESC NULLS LAST, custid DESC NULLS LAST, transdate DESC,
                 returnid DESC NULLS LAST) = 1
), returns AS (
    SELECT *, sum(coalesce(quantity, 0)) OVER (PARTITION BY returnid) AS units_back
    FROM kept
    WHERE transtype = 'RET'
)
SELECT r.transid, r.custid, r.returnid,
       CASE WHEN r.returnid IS NULL THEN 'no_reference'
            WHEN p.transid IS NULL THEN 'unknown_purchase'
            WHEN r.custid <> p.custid THEN 'other_customer'
            WHEN r.trans_day < p.trans_day THEN 'before_purchase'
            WHEN p.quantity < r.units_back THEN 'over_returned'
            ELSE 'ok' END AS status,
       (r.trans_day - p.trans_day)::INTEGER AS days_to_return
FROM returns AS r LEFT JOIN (FROM kept WHERE transtype = 'PUR') AS p ON p.transid = r.returnid
