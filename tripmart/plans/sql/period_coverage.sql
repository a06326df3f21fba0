-- Rows delivered per feed and month of 2023-01 to 2024-12, 0 where none.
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
grid AS (
  SELECT f.service_type, CAST(year(m) AS INTEGER) AS src_year, CAST(month(m) AS INTEGER) AS src_month
  FROM (VALUES ('green'), ('yellow')) f(service_type),
       generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) g(m)
)
SELECT g.service_type, g.src_year, g.src_month, COUNT(t.service_type) AS row_count
FROM grid g LEFT JOIN trips t USING (service_type, src_year, src_month)
GROUP BY 1, 2, 3
