WITH gaps AS (
    SELECT source, id,
           concat_ws(',', if(fname IS NULL, 'fname', NULL), if(lname IS NULL, 'lname', NULL),
                     if(street_address IS NULL, 'street_address', NULL), if(district IS NULL, 'district', NULL),
                     if(voivodship IS NULL, 'voivodship', NULL), if(postcode IS NULL, 'postcode', NULL)) AS missing
    FROM {{clean_records}}
)
SELECT source, if(missing = '', 'none', missing) AS missing_columns, count(*) AS records,
       count(DISTINCT id) AS accounts, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM gaps
GROUP BY source, missing
