-- The fields of each feed in record order, with their widths or their separator.
WITH layouts(feed, separator, names, widths) AS (VALUES
    ('a_customer_lines', NULL,
     ['custid', 'fname', 'lname', 'street_address', 'district', 'voivodship', 'postcode', 'preferred'],
     [8, 20, 25, 90, 30, 20, 5, 1]),
    ('a_transaction_lines', NULL,
     ['transid', 'transtype', 'transdate', 'custid', 'prodid', 'quantity', 'price', 'discount', 'returnid',
      'reason'],
     [9, 3, 6, 8, 8, 3, 7, 3, 9, 30]),
    ('b_customer_lines', '|',
     ['custid', 'fname', 'lname', 'street_address', 'district', 'voivodship', 'postcode'], NULL),
    ('b_transaction_lines', ',', ['transid', 'prodid', 'price', 'quantity', 'transdate', 'custid'], NULL),
    ('cust_info_records', NULL,
     ['id', 'fname', 'lname', 'street_address', 'district', 'voivodship', 'postcode', 'est_income',
      'own_or_rent', 'info_date'],
     [9, 42, 32, 110, 40, 50, 5, 8, 1, 10])
)
SELECT feed, separator, len(names) AS fields, place, names[place] AS field_name, widths[place] AS width,
       1 + coalesce(list_sum(widths[:place - 1]), 0)::INTEGER AS start
FROM (SELECT *, unnest(generate_series(1, len(names))) AS place FROM layouts)
