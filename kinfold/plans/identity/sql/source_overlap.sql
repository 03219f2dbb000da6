WITH people AS (
    SELECT string_agg(DISTINCT source, '' ORDER BY source) AS sources, count(*) AS records
    FROM {{clean_records}}
    WHERE is_complete
    GROUP BY fname, lname, street_address, district, voivodship, postcode
)
SELECT sources, count(*) AS identities, sum(records)::BIGINT AS records FROM people GROUP BY sources
