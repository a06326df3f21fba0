-- Green trips tagged with their feed.
SELECT *, 'green' AS service_type FROM green_tripdata
