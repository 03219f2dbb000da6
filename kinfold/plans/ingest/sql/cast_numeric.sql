SELECT feed, line_id, field_name, cell, number
FROM {{feed_cells}}
WHERE is_number AND cell <> '' AND framing_fault IS DISTINCT FROM 'quoting'
