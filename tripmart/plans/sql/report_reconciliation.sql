-- Per feed: input rows and money against the report's groups and totals, files of 2024.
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
input AS (SELECT * FROM trips WHERE src_year = 2024),
report AS (
  SELECT PULocationID AS revenue_zone, CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month, service_type,
         CAST(SUM(CAST(floor(fare_amount * 1000000 + 0.5) AS BIGINT)) AS DOUBLE) / 1000000 AS f,
         CAST(SUM(CAST(floor(total_amount * 1000000 + 0.5) AS BIGINT)) AS DOUBLE) / 1000000 AS t
  FROM input GROUP BY 1, 2, 3
)
SELECT i.service_type, i.trip_rows, r.report_groups, i.trips_fare, r.report_fare, i.trips_total, r.report_total
FROM (SELECT service_type, COUNT(*) AS trip_rows,
             CAST(SUM(CAST(floor(fare_amount * 1000000 + 0.5) AS BIGINT)) AS DOUBLE) / 1000000 AS trips_fare,
             CAST(SUM(CAST(floor(total_amount * 1000000 + 0.5) AS BIGINT)) AS DOUBLE) / 1000000 AS trips_total
      FROM input GROUP BY 1) i
JOIN (SELECT service_type, COUNT(*) AS report_groups,
             CAST(SUM(CAST(floor(f * 1000000 + 0.5) AS BIGINT)) AS DOUBLE) / 1000000 AS report_fare,
             CAST(SUM(CAST(floor(t * 1000000 + 0.5) AS BIGINT)) AS DOUBLE) / 1000000 AS report_total
      FROM report GROUP BY 1) r USING (service_type)
