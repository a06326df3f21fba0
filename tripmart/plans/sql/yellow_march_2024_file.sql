-- Yellow trips of the 2024-03 file, without the period columns.
SELECT * EXCLUDE (src_year, src_month) FROM yellow_tripdata WHERE src_year = 2024 AND src_month = 3
