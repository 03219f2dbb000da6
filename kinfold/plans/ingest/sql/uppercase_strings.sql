SELECT custid, upper(replace(COLUMNS(* EXCLUDE (custid)), 'ß', 'SS')) FROM b_customers
