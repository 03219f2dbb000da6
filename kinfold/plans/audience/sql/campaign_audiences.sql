WITH spenders AS (
    SELECT campaign_id, buyers.* FROM campaigns JOIN {{matched_buyers}} AS buyers ON purchases > transaction_threshold
), incomes AS (
    SELECT campaign_id, id, fname, lname, street_address, district, voivodship, postcode, est_income, own_or_rent,
           est_income > vip_income
               AND row_number() OVER (PARTITION BY campaign_id ORDER BY est_income DESC, id) <= max_reject AS is_top
    FROM campaigns JOIN {{exact_records}} ON est_income > income_threshold
), earners AS (
    FROM incomes QUALIFY NOT bool_or(is_top) OVER (PARTITION BY campaign_id, id)
)
SELECT campaign_id, coalesce(a_id, b_id, earners.id) AS id,
       CASE WHEN a_id IS NOT NULL THEN 'A' WHEN b_id IS NOT NULL THEN 'B' ELSE 'C' END AS source,
       fname, lname, street_address, district, voivodship, postcode,
       coalesce(nullif(preferred, ''), '2') AS preferred, est_income, coalesce(own_or_rent, 'U') AS own_or_rent,
       purchases
FROM spenders FULL JOIN earners USING (campaign_id, fname, lname, street_address, district, voivodship, postcode)
