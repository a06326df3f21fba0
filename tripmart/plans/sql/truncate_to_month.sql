-- Each yellow pickup and the start of its month.
SELECT tpep_pickup_datetime, CAST(date_trunc('month', tpep_pickup_datetime) AS TIMESTAMP) AS month_start
FROM yellow_tripdata
