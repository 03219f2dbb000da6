SELECT id, source, preferred, own_or_rent FROM {{customer_audience}}
