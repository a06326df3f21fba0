-- Trips whose pickup month differs from their file month, or with no pickup, over all files.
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
SELECT service_type, src_year, src_month, CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS pickup_month,
       COUNT(*) AS trip_count
FROM trips
WHERE pickup_datetime IS NULL OR date_trunc('month', pickup_datetime) <> make_timestamp(src_year, src_month, 1, 0, 0, 0)
GROUP BY 1, 2, 3, 4
