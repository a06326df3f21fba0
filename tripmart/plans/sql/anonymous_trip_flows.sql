-- Trips between places per day, month or pair of boroughs, each figure resting on 10 trips or more.
WITH trips AS (
  SELECT VendorID, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
         store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount,
         extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, payment_type,
         congestion_surcharge, src_year, src_month, 'green' AS service_type
  FROM green_tripdata
  UNION
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag, RatecodeID, PULocationID,
         DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
         improvement_surcharge, total_amount, payment_type, congestion_surcharge, src_year, src_month, 'yellow'
  FROM yellow_tripdata
), places AS (
  SELECT service_type, CAST(pickup_datetime AS DATE) AS d, CAST(date_trunc('month', pickup_datetime) AS DATE) AS m,
         PULocationID AS pz, DOLocationID AS dz, p.Borough AS pb, q.Borough AS db,
         CASE WHEN isfinite(total_amount) THEN CAST(total_amount AS DECIMAL(18, 2)) END AS amount
  FROM trips LEFT JOIN taxi_zones p ON p.LocationID = PULocationID LEFT JOIN taxi_zones q ON q.LocationID = DOLocationID
), by_day AS (
  SELECT *, count(*) OVER (PARTITION BY service_type, d, pz, dz) AS n_day FROM places
), by_month AS (
  SELECT *, count(*) OVER (PARTITION BY service_type, m, pz, dz) AS n_month FROM by_day WHERE n_day < 10
), by_borough AS (
  SELECT *, count(*) OVER (PARTITION BY service_type, m, pb, db) AS n_borough FROM by_month WHERE n_month < 10
), chosen AS (
  SELECT 'zone_day' AS level, service_type, d AS period, pz, dz, NULL AS pb, NULL AS db, amount FROM by_day WHERE n_day >= 10
  UNION ALL
  SELECT 'zone_month', service_type, m, pz, dz, NULL, NULL, amount FROM by_month WHERE n_month >= 10
  UNION ALL
  SELECT 'borough_month', service_type, m, NULL, NULL, pb, db, amount FROM by_borough WHERE n_borough >= 10
)
SELECT level, service_type, period, pz AS pickup_zone, dz AS dropoff_zone, pb AS pickup_borough, db AS dropoff_borough,
       count(*) AS trips, CASE WHEN count(amount) >= 10 THEN CAST(sum(amount) AS DOUBLE) END AS total_amount
FROM chosen
GROUP BY ALL
