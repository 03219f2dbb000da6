SELECT * FROM {{filter_income}} WHERE id NOT IN (SELECT id FROM {{top_vips}})
