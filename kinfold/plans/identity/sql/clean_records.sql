-- All customer rows with their identity in its clean form.
WITH cleaned AS (
    SELECT source, id,
           nullif(trim(regexp_replace(
               COLUMNS(['fname', 'lname', 'street_address', 'district', 'voivodship', 'postcode']),
               '[' || {{white_space}} || ']+', ' ', 'g'), ' '), ''),
           preferred, est_income, own_or_rent, info_day
    FROM {{exact_records}}
)
SELECT *, fname || lname || street_address || district || voivodship || postcode IS NOT NULL AS is_complete
FROM cleaned
