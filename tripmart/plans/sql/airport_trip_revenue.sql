-- Trips and revenue from and to airport zones per feed and pickup month, files of 2024.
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
),
airports AS (SELECT DISTINCT LocationID FROM taxi_zones WHERE service_zone = 'Airports'),
tagged AS (
  SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month, total_amount,
         CASE WHEN PULocationID IN (SELECT LocationID FROM airports) THEN 'from_airport'
              WHEN DOLocationID IN (SELECT LocationID FROM airports) THEN 'to_airport' END AS direction
  FROM trips WHERE src_year = 2024
)
SELECT service_type, revenue_month, direction, COUNT(*) AS trip_count,
       CAST(SUM(CAST(floor(total_amount * 1000000 + 0.5) AS BIGINT)) AS DOUBLE) / 1000000 AS total_amount
FROM tagged WHERE direction IS NOT NULL
GROUP BY 1, 2, 3
