WITH all_a AS MATERIALIZED (FROM a_customers UNION ALL FROM {{scan_fixed_width_customers}}),
all_b AS MATERIALIZED (FROM b_customers UNION ALL FROM {{scan_pipe_customers}}),
all_c AS MATERIALIZED (FROM cust_info UNION ALL FROM {{scan_ebcdic_records}}),
regrouped AS (
    WITH a_customers AS (FROM all_a), b_customers AS (FROM all_b), cust_info AS (FROM all_c)
    FROM {{identity_clusters}}
), labelled AS (
    SELECT source, id, earlier.person_source AS old_source, earlier.person_id AS old_id,
           first_value(earlier.person_id) OVER person IS NULL AS all_new,
           coalesce(first_value(earlier.person_source) OVER person, regrouped.person_source) AS person_source,
           coalesce(first_value(earlier.person_id) OVER person, regrouped.person_id) AS person_id
    FROM regrouped LEFT JOIN {{identity_clusters}} AS earlier USING (source, id)
    WINDOW person AS (
        PARTITION BY regrouped.person_source, regrouped.person_id ORDER BY earlier.person_source, earlier.person_id)
)
SELECT source, id, person_source, person_id,
       CASE WHEN all_new THEN 'new'
            WHEN old_id IS NULL THEN 'joined'
            WHEN old_source = person_source AND old_id = person_id THEN 'same'
            ELSE 'merged' END AS change_kind
FROM labelled
