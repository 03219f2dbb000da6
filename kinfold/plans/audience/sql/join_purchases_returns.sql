SELECT custid, bought, returned FROM {{sum_purchases_a}} FULL JOIN {{sum_returns_a}} USING (custid)
