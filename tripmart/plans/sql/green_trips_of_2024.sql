-- Every green trip of files of 2024.
SELECT * FROM green_tripdata WHERE src_year = 2024
