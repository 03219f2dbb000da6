WITH a_customers AS MATERIALIZED {{scan_fixed_width_customers}},
     a_transactions AS MATERIALIZED {{scan_fixed_width_transactions}},
     b_customers AS MATERIALIZED {{scan_pipe_customers}},
     b_transactions AS MATERIALIZED {{scan_csv_transactions}},
     cust_info AS MATERIALIZED {{scan_ebcdic_records}}
SELECT id, source,
       nullif(COLUMNS(['fname', 'lname', 'street_address', 'district', 'voivodship', 'postcode']), ''),
       preferred, est_income, nullif(own_or_rent, '') AS own_or_rent, purchases
FROM {{customer_audience}}
