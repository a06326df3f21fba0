-- Period, file name, curated folder and report table of every distinct raw object path.
SELECT object_path, split_part(object_path, '/', 2) AS feed,
       CAST(split_part(object_path, '/', 3) AS INTEGER) AS src_year,
       CAST(split_part(object_path, '/', 4) AS INTEGER) AS src_month,
       split_part(object_path, '/', 5) AS file_name,
       'pq/' || split_part(object_path, '/', 2) || '/' || split_part(object_path, '/', 3) || '/'
             || split_part(object_path, '/', 4) AS curated_dir,
       'reports_' || split_part(object_path, '/', 3) AS report_table
FROM (SELECT DISTINCT object_path FROM raw_objects)
