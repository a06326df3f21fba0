-- Trips, revenue and tip share per feed, pickup month and payment type, files of 2024.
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
SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month, payment_type,
       CASE WHEN payment_type IS NULL THEN NULL WHEN payment_type = 0 THEN 'not recorded'
            WHEN payment_type = 1 THEN 'card' WHEN payment_type = 2 THEN 'cash'
            WHEN payment_type = 3 THEN 'no charge' WHEN payment_type = 4 THEN 'dispute' ELSE 'other' END AS payment_label,
       COUNT(*) AS trip_count,
       CAST(SUM(CAST(floor(total_amount * 1000000 + 0.5) AS BIGINT)) AS DOUBLE) / 1000000 AS total_amount,
       CASE WHEN SUM(CAST(floor(fare_amount * 1000000 + 0.5) AS BIGINT)) <> 0
            THEN (CAST(SUM(CAST(floor(tip_amount * 1000000 + 0.5) AS BIGINT)) AS DOUBLE) / 1000000)
                 / (CAST(SUM(CAST(floor(fare_amount * 1000000 + 0.5) AS BIGINT)) AS DOUBLE) / 1000000) END AS tip_share
FROM trips WHERE src_year = 2024
GROUP BY 1, 2, 3
