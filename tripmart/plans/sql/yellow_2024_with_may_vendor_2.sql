-- Yellow trips of files of 2024, with May's file reduced to vendor 2.
SELECT * FROM yellow_tripdata WHERE src_year = 2024 AND (src_month <> 5 OR VendorID = 2)
