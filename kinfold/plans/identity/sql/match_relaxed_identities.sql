WITH forms AS (
    SELECT DISTINCT source, id, [fname, lname, street_address, district, voivodship, postcode] AS exact,
           list_transform(exact, lambda value: translate(value, 'ĄĆĘŁŃÓŚŹŻ', 'ACELNOSZZ')) AS plain,
           list_transform([plain[1][:20], plain[2][:25], plain[3][:90]] || plain[4:],
                          lambda value: translate(value, ' .,-', '')) AS bare
    FROM {{clean_records}}
    WHERE is_complete
), tiers AS (
    SELECT source, id, unnest([1, 2, 3, 4]) AS tier, unnest([exact, plain, bare, bare]) AS offered,
           unnest([exact, plain, bare, [bare[2], bare[1]] || bare[3:]]) AS sought
    FROM forms
)
SELECT l.source AS left_source, l.id AS left_id, r.source AS right_source, r.id AS right_id, min(l.tier) AS tier
FROM tiers AS l JOIN tiers AS r ON l.tier = r.tier AND l.sought = r.offered AND l.source < r.source
GROUP BY ALL
