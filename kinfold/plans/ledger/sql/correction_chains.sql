WITH RECURSIVE transactions AS (
    SELECT transid, min(returnid) AS parent FROM a_transactions GROUP BY transid
), walks(origin, reached, passed) AS (
    SELECT transid, parent, [transid] FROM transactions WHERE parent IS NOT NULL
    UNION ALL
    SELECT origin, parent, list_append(passed, reached)
    FROM walks JOIN transactions ON transid = reached
    WHERE parent IS NOT NULL AND NOT list_contains(passed, reached)
), ends AS (
    SELECT origin, arg_max(reached, len(passed)) AS reached, max(len(passed)) AS steps FROM walks GROUP BY origin
)
SELECT origin AS transid,
       CASE WHEN parent IS NOT NULL THEN 'cycle' WHEN last.transid IS NULL THEN 'broken' ELSE 'rooted' END AS status,
       CASE WHEN parent IS NULL THEN reached END AS root_transid,
       CASE WHEN parent IS NULL THEN steps::INTEGER END AS depth
FROM ends LEFT JOIN transactions AS last ON last.transid = reached
