SELECT feed, line_id, file_name, fault AS reason, field_name
FROM {{judged_records}}
WHERE fault IS NOT NULL
