-- The people whose home ownership is predicted, with what is known of it.
WITH known AS (
    SELECT id, list(DISTINCT upper(own_or_rent)) FILTER (upper(own_or_rent) IN ('O', 'R')) AS codes
    FROM cust_info
    GROUP BY id
)
SELECT id, if(len(codes) = 1, if(id % 5 = 0, 'test', 'train'), 'unknown') AS data_role,
       CASE WHEN len(codes) = 1 THEN codes[1] END AS known_status
FROM known
