-- Every yellow trip of files of 2024 picked up in zone 161 during March 2024.
SELECT * FROM yellow_tripdata
WHERE src_year = 2024 AND PULocationID = 161
  AND tpep_pickup_datetime >= TIMESTAMP '2024-03-01' AND tpep_pickup_datetime < TIMESTAMP '2024-04-01'
