-- Each zone's monthly revenue in 2024 against the same month of 2023, per feed, over all files.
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
SELECT PULocationID AS revenue_zone, service_type, CAST(month(pickup_datetime) AS INTEGER) AS month_of_year,
       CAST(SUM(CAST(floor(CASE WHEN year(pickup_datetime) = 2023 THEN total_amount END * 1000000 + 0.5) AS BIGINT)) AS DOUBLE) / 1000000 AS total_2023,
       CAST(SUM(CAST(floor(CASE WHEN year(pickup_datetime) = 2024 THEN total_amount END * 1000000 + 0.5) AS BIGINT)) AS DOUBLE) / 1000000 AS total_2024,
       CASE WHEN total_2023 <> 0 THEN total_2024 / total_2023 - 1 END AS change
FROM trips
WHERE pickup_datetime IS NOT NULL AND year(pickup_datetime) IN (2023, 2024)
GROUP BY 1, 2, 3
