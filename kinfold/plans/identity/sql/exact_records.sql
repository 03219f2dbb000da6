-- All customer rows, upper-cased and with postcodes padded.
SELECT source, id,
       upper(replace(COLUMNS(['fname', 'lname', 'street_address', 'district', 'voivodship']), 'ß', 'SS')),
       if(digits SIMILAR TO '[0-9]{1,5}', lpad(digits, 5, '0'), upper(replace(postcode, 'ß', 'SS'))) AS postcode,
       upper(replace(COLUMNS(['preferred', 'own_or_rent']), 'ß', 'SS')), est_income, info_date,
       CASE WHEN info_date SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND info_date >= '0001'
            THEN try_cast(info_date AS DATE) END AS info_day
FROM (SELECT *, trim(postcode, {{white_space}}) AS digits FROM {{stored_records}})
