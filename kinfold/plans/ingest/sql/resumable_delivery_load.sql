SELECT feed, file_name, count(*) AS records,
       count(*) FILTER (decoded = '') AS skipped,
       count(*) FILTER (decoded <> '' AND good.received_on IS NULL) AS rejected,
       count(good.received_on) AS loaded,
       CASE WHEN feed NOT LIKE '%customer%'
            THEN coalesce(sum(price::DECIMAL(28, 2) * quantity), sum(est_income::DECIMAL(38, 2)), 0)
       END AS control_total
FROM {{feed_records}} LEFT JOIN {{delivered_rows}} AS good USING (feed, line_id, file_name)
GROUP BY feed, file_name
