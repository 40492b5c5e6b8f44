-- The readings whose key or partition does not follow from their device_id.
WITH expected AS (
  SELECT record_key, partition_code, record_offset, device_id::VARCHAR AS expected_key,
         ((device_id % n + n) % n)::INT AS expected_partition
  FROM (SELECT *, (SELECT partition_count FROM store_tables WHERE table_name = 'reading_log') AS n
        FROM reading_log)
)
SELECT *, CASE WHEN record_key = expected_key THEN 'partition'
               WHEN partition_code = expected_partition THEN 'key' ELSE 'both' END AS fault
FROM expected WHERE record_key <> expected_key OR partition_code <> expected_partition
