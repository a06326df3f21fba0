-- Pickup and dropoff zone ids that are NULL or absent from the zone table, over all files.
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
roles AS (
  SELECT service_type, 'pickup' AS role, PULocationID AS zone_id FROM trips
  UNION ALL
  SELECT service_type, 'dropoff', DOLocationID FROM trips
)
SELECT service_type, role, CAST(zone_id AS INTEGER) AS zone_id, COUNT(*) AS trip_count
FROM roles
WHERE zone_id IS NULL OR zone_id NOT IN (SELECT LocationID FROM taxi_zones)
GROUP BY 1, 2, 3
