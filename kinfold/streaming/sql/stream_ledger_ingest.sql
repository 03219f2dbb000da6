SELECT upper(feed[1]) AS source, line_id, received_on, transid, coalesce(transtype, 'PUR') AS transtype, transdate,
       custid, prodid, quantity, price
FROM {{delivered_rows}}
WHERE feed LIKE '%transaction%'
