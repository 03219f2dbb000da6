SELECT feed, line_id, field_name, cell FROM {{feed_cells}} WHERE feed NOT LIKE 'b%'
