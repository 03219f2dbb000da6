SELECT fname, lname, street_address, district, voivodship, postcode,
       first(r.id ORDER BY r.source, r.id) AS id, min(r.source) AS source,
       min(r.id) FILTER (r.source = 'A') AS a_id, min(r.id) FILTER (r.source = 'B') AS b_id,
       min(r.id) FILTER (r.source = 'C') AS c_id,
       coalesce(min(nullif(r.preferred, '')), '2') AS preferred,
       first(r.est_income ORDER BY info_day DESC NULLS LAST, r.est_income DESC NULLS LAST)
           FILTER (r.source = 'C') AS est_income,
       coalesce(first(r.own_or_rent ORDER BY info_day DESC NULLS LAST, r.est_income DESC NULLS LAST, r.own_or_rent)
           FILTER (r.source = 'C'), 'U') AS own_or_rent,
       count(*) AS records
FROM {{clean_records}} AS r
WHERE is_complete
GROUP BY ALL
