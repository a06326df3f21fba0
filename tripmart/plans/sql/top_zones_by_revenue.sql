-- Five pickup zones with the highest total revenue per feed and pickup month, files of 2024.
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
report AS (
  SELECT PULocationID AS revenue_zone, CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month, service_type, CAST(SUM(CAST(floor(total_amount * 1000000 + 0.5) AS BIGINT)) AS DOUBLE) / 1000000 AS revenue_monthly_total_amount
  FROM trips WHERE src_year = 2024 GROUP BY 1, 2, 3
),
ranked AS (
  SELECT service_type, revenue_month,
         CAST(row_number() OVER (PARTITION BY service_type, revenue_month
                                 ORDER BY revenue_monthly_total_amount DESC, revenue_zone) AS INTEGER) AS rank,
         revenue_zone, revenue_monthly_total_amount
  FROM report
  WHERE revenue_zone IS NOT NULL AND revenue_month IS NOT NULL AND revenue_monthly_total_amount IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 5
