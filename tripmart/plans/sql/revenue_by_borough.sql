-- Revenue and trips per pickup borough, pickup month and feed, files of 2024.
-- Amounts are summed as whole micro-units (1e-6), the order-independent form the jobs use.
WITH trips AS (
  SELECT VendorID, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
         store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount,
         extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, payment_type,
         congestion_surcharge, src_year, src_month, 'green' AS service_type
  FROM green_tripdata
  UNION ALL
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag, RatecodeID, PULocationID,
         DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
         improvement_surcharge, total_amount, payment_type, congestion_surcharge, src_year, src_month, 'yellow'
  FROM yellow_tripdata
)
SELECT z.Borough AS borough, CAST(date_trunc('month', t.pickup_datetime) AS TIMESTAMP) AS revenue_month,
       t.service_type, CAST(SUM(CAST(floor(t.total_amount * 1000000 + 0.5) AS BIGINT)) AS DOUBLE) / 1000000 AS total_amount,
       COUNT(*) AS trip_count
FROM trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE t.src_year = 2024
GROUP BY 1, 2, 3
