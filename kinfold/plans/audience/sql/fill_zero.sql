SELECT custid, coalesce(bought, 0) AS bought, coalesce(returned, 0) AS returned FROM {{join_purchases_returns}}
