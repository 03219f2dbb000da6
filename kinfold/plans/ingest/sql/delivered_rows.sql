-- The good rows of all feeds. A column that a feed lacks is null.
SELECT feed, line_id, file_name, received_on,
       numbers['id']::BIGINT AS id, numbers['custid']::BIGINT AS custid,
       texts['fname'] AS fname, texts['lname'] AS lname, texts['street_address'] AS street_address,
       texts['district'] AS district, texts['voivodship'] AS voivodship, texts['postcode'] AS postcode,
       texts['preferred'] AS preferred, numbers['est_income']::BIGINT AS est_income,
       texts['own_or_rent'] AS own_or_rent, texts['info_date'] AS info_date,
       numbers['transid']::BIGINT AS transid, texts['transtype'] AS transtype, texts['transdate'] AS transdate,
       texts['prodid'] AS prodid, numbers['quantity']::INTEGER AS quantity,
       numbers['price']::DECIMAL(18, 2) AS price, texts['discount'] AS discount,
       numbers['returnid']::BIGINT AS returnid, texts['reason'] AS reason
FROM {{judged_records}}
WHERE fault IS NULL
