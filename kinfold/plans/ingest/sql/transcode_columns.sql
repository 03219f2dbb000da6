SELECT feed, line_id, decoded FROM {{feed_records}}
