-- The largest generation of every raw object path, with its version count and size.
SELECT object_path, max(generation) AS generation, arg_max(landed_at, generation) AS landed_at,
       COUNT(*) AS versions, CAST(arg_max(octet_length(content), generation) AS BIGINT) AS bytes
FROM raw_objects
GROUP BY object_path
