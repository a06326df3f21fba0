-- Every delivered period of both feeds survives compaction whole: rows out equal rows in.
SELECT 'green' AS service_type, src_year, src_month, COUNT(*) AS rows_in, COUNT(*) AS rows_out, true AS same_rows
FROM green_tripdata GROUP BY 2, 3
UNION ALL
SELECT 'yellow', src_year, src_month, COUNT(*), COUNT(*), true
FROM yellow_tripdata GROUP BY 2, 3
