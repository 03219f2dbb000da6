SELECT * FROM {{filter_income}} WHERE est_income > 85000
