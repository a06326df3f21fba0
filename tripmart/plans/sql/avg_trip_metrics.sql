-- Mean passenger count and trip distance per report group, files of 2024.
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
SELECT PULocationID AS revenue_zone, CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month, service_type,
       CAST(SUM(passenger_count) AS DOUBLE) / NULLIF(COUNT(passenger_count), 0) AS avg_montly_passenger_count,
       CAST(SUM(CAST(floor(trip_distance * 1000000 + 0.5) AS BIGINT)) AS DOUBLE) / NULLIF(COUNT(trip_distance), 0) / 1000000 AS avg_montly_trip_distance
FROM trips WHERE src_year = 2024
GROUP BY 1, 2, 3
