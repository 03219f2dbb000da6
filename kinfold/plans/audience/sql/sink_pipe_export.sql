SELECT array_to_string(list_transform(
           [id, source, fname, lname, street_address, district, voivodship, postcode, preferred, est_income,
            own_or_rent, purchases],
           lambda field: if(regexp_matches(field, '[|"\r\n]'), '"' || replace(field, '"', '""') || '"', field)
       ), '|') AS record_text
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM {{customer_audience}})
