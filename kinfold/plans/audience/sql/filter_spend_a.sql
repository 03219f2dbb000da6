SELECT * FROM {{join_customers_a}} WHERE sum_a > 300000
