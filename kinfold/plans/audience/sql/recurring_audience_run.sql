-- The whole audience is built anew for every day of delivery; '-infinity' is the day of the stored tables.
WITH archived AS MATERIALIZED {{archive_delivered_files}},
first_offers AS (
    SELECT feed, file_name
    FROM (SELECT feed, file_name, received_on, list(raw_hex ORDER BY record_no) AS content FROM archived GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY feed, content ORDER BY received_on, file_name) = 1
), offered AS MATERIALIZED (
    SELECT feed, row_number() OVER () AS line_id, file_name, received_on, unhex(raw_hex) AS raw_bytes
    FROM archived JOIN first_offers USING (feed, file_name)
), delivered AS MATERIALIZED (
    WITH a_customer_lines AS (SELECT * EXCLUDE feed FROM offered WHERE feed = 'a_customer_lines'),
         a_transaction_lines AS (SELECT * EXCLUDE feed FROM offered WHERE feed = 'a_transaction_lines'),
         b_customer_lines AS (SELECT * EXCLUDE feed FROM offered WHERE feed = 'b_customer_lines'),
         b_transaction_lines AS (SELECT * EXCLUDE feed FROM offered WHERE feed = 'b_transaction_lines'),
         cust_info_records AS (SELECT * EXCLUDE feed FROM offered WHERE feed = 'cust_info_records')
    SELECT *, upper(feed[1]) AS source, feed LIKE '%transaction%' AS is_ledger FROM {{delivered_rows}}
), days AS MATERIALIZED (
    SELECT day, row_number() OVER (ORDER BY day) AS day_no, lead(day) OVER (ORDER BY day) AS next_day
    FROM (SELECT '-infinity'::DATE AS day UNION SELECT received_on FROM delivered)
), people AS MATERIALIZED (
    FROM days JOIN (
        SELECT *, '-infinity'::DATE AS received_on FROM {{exact_records}}
        UNION ALL BY NAME SELECT * REPLACE (coalesce(id, custid) AS id) FROM delivered WHERE NOT is_ledger
    ) ON received_on <= day
    QUALIFY received_on = max(received_on) OVER (PARTITION BY day, source, id)
), totals AS MATERIALIZED (
    SELECT day, source, custid AS id, sum(spend) AS spend
    FROM days JOIN (
        SELECT *, '-infinity'::DATE AS received_on FROM {{account_spend}}
        UNION ALL
        SELECT source, custid, coalesce(if(transtype = 'RET', -price, price)::DECIMAL(28, 2) * quantity, 0), received_on
        FROM delivered
        WHERE is_ledger AND custid IS NOT NULL AND (source = 'B' OR transtype IN ('PUR', 'RET'))
    ) ON received_on <= day
    GROUP BY ALL
), vips AS (
    SELECT day, id FROM people WHERE est_income > 85000
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY est_income DESC, id) <= 200
), spenders AS (
    SELECT day, fname, lname, street_address, district, voivodship, postcode, a.id AS a_id, b.id AS b_id,
           coalesce(a.spend, 0) + coalesce(b.spend, 0) AS purchases
    FROM (FROM totals JOIN people USING (day, source, id) WHERE source = 'A') AS a
    FULL JOIN (FROM totals LEFT JOIN people USING (day, source, id) WHERE source = 'B') AS b
        USING (day, fname, lname, street_address, district, voivodship, postcode)
    WHERE purchases > 300000
), members AS (
    SELECT day, CASE WHEN a_id IS NOT NULL THEN 'A' WHEN b_id IS NOT NULL THEN 'B' ELSE 'C' END AS source,
           coalesce(a_id, b_id, c.id) AS id, max(purchases) AS purchases, max(est_income) AS est_income
    FROM spenders FULL JOIN (FROM people ANTI JOIN vips USING (day, id) WHERE est_income > 50000) AS c
        USING (day, fname, lname, street_address, district, voivodship, postcode)
    GROUP BY 1, 2, 3
), islands AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY source, id ORDER BY day) AS days_absent
    FROM members JOIN days USING (day)
)
SELECT source, id, row_number() OVER (PARTITION BY source, id ORDER BY days_absent) AS stay_no,
       nullif(min(day), '-infinity') AS entered_on, last(next_day ORDER BY day) AS left_on,
       last(purchases ORDER BY day) AS purchases, last(est_income ORDER BY day) AS est_income
FROM islands
GROUP BY source, id, days_absent
