WITH versions AS (
    SELECT 'A' AS source, * FROM a_transactions
    UNION ALL BY NAME SELECT 'B' AS source, 'PUR' AS transtype, * FROM b_transactions
    UNION ALL BY NAME SELECT * FROM {{stream_ledger_ingest}}
), upper_cased AS (
    SELECT * EXCLUDE (transtype, transdate, prodid),
           upper(replace(COLUMNS(['transtype', 'transdate', 'prodid']), 'ß', 'SS'))
    FROM versions
)
SELECT source, transid, transtype, transdate, custid, prodid, quantity, price, received_on
FROM upper_cased
QUALIFY row_number() OVER (
    PARTITION BY source, transid
    ORDER BY received_on DESC, line_id DESC NULLS LAST, transtype DESC, transdate DESC NULLS LAST,
             custid DESC NULLS LAST, prodid DESC NULLS LAST, quantity DESC NULLS LAST, price DESC NULLS LAST) = 1
