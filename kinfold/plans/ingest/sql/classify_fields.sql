SELECT feed, line_id, field_name,
       CASE WHEN cell = '' THEN 'blank'
            WHEN regexp_matches(cell, '[a-zA-Z./-]') THEN 'text'
            WHEN cell SIMILAR TO '\+?[0-9]+' AND try_cast(cell AS BIGINT) IS NOT NULL THEN 'integer'
            ELSE 'invalid' END AS kind,
       CASE WHEN kind = 'integer' THEN try_cast(cell AS BIGINT) END AS int_value,
       CASE WHEN kind <> 'integer' THEN upper(replace(cell, 'ß', 'SS')) END AS text_value
FROM {{trim_fields}}
