SELECT * FROM {{join_customers_b}} WHERE sum_b > 300000
