-- Per delivered feed-month: rows, missing keys, suspicious values and extra copies, over all files.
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
SELECT service_type, src_year, src_month, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE pickup_datetime IS NULL) AS null_pickup,
       COUNT(*) FILTER (WHERE PULocationID IS NULL) AS null_zone,
       COUNT(*) FILTER (WHERE passenger_count = 0) AS zero_passengers,
       COUNT(*) FILTER (WHERE passenger_count IS NULL) AS null_passengers,
       COUNT(*) FILTER (WHERE fare_amount < 0) AS negative_fare,
       COUNT(*) FILTER (WHERE pickup_datetime IS NOT NULL
                        AND date_trunc('month', pickup_datetime) <> make_timestamp(src_year, src_month, 1, 0, 0, 0)) AS outside_period,
       COUNT(*) FILTER (WHERE dropoff_datetime < pickup_datetime) AS dropoff_before_pickup,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM trips d
                   WHERE d.service_type = t.service_type AND d.src_year = t.src_year AND d.src_month = t.src_month)) AS extra_copies
FROM trips t
GROUP BY 1, 2, 3
