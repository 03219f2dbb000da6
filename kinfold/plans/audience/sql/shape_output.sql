SELECT * FROM {{customer_audience}}
