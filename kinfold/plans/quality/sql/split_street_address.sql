WITH endings AS (
    SELECT DISTINCT street_address,
           regexp_extract(street_address, '^(.*?) ([0-9]+[A-Z]?)(?:(?:/| M\. )([0-9]+))?$',
                          ['place', 'house', 'flat']) AS found
    FROM {{clean_records}}
    WHERE street_address IS NOT NULL
), markers AS (
    SELECT *, list_min(list_transform(['UL.', 'AL.', 'PL.', 'OS.', 'ULICA '],
                                      lambda word: nullif(strpos(' ' || found.place, ' ' || word), 0))) AS marker,
           substr(found.place, marker) AS street
    FROM endings
)
SELECT street_address, coalesce(found.house, '') <> '' AS parsed,
       nullif(rtrim(coalesce(left(found.place, marker - 1), found.place), ' ,'), '') AS post_town,
       left(street, 2) AS street_kind,
       nullif(trim(substr(street, if(street LIKE 'ULICA %', 7, 4)), ' '), '') AS street_name,
       nullif(found.house, '') AS house_no, nullif(found.flat, '') AS flat_no
FROM markers
