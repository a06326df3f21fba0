-- Yellow trips projected to the columns both feeds share, in green's order.
SELECT VendorID, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount,
       extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, payment_type,
       congestion_surcharge, src_year, src_month
FROM yellow_tripdata
