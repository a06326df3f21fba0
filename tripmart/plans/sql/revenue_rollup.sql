-- Total revenue and trips at zone-month-feed, month-feed and feed level, files of 2024.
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
fine AS (SELECT PULocationID AS revenue_zone, CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month, service_type, total_amount FROM trips WHERE src_year = 2024)
SELECT 'zone' AS level, revenue_zone, revenue_month, service_type,
       CAST(SUM(CAST(floor(total_amount * 1000000 + 0.5) AS BIGINT)) AS DOUBLE) / 1000000 AS total_amount, COUNT(*) AS trip_count
FROM fine GROUP BY 2, 3, 4
UNION ALL
SELECT 'month', NULL, revenue_month, service_type,
       CAST(SUM(CAST(floor(total_amount * 1000000 + 0.5) AS BIGINT)) AS DOUBLE) / 1000000, COUNT(*)
FROM fine GROUP BY 3, 4
UNION ALL
SELECT 'feed', NULL, NULL, service_type, CAST(SUM(CAST(floor(total_amount * 1000000 + 0.5) AS BIGINT)) AS DOUBLE) / 1000000, COUNT(*)
FROM fine GROUP BY 4
