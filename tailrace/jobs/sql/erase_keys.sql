-- Per table and partition, the records of retired devices and of all others.
WITH latest AS (
  SELECT * FROM device_log
  QUALIFY row_number() OVER (
    PARTITION BY record_key ORDER BY record_offset DESC, partition_code DESC) = 1
), stored AS (
  SELECT 'reading_log' AS table_name, record_key, partition_code, record_offset FROM reading_log
  UNION ALL SELECT 'device_log', record_key, partition_code, record_offset FROM device_log
  UNION ALL SELECT 'device_mirror', record_key, partition_code, record_offset FROM device_mirror
), judged AS (
  SELECT *, record_key IN (SELECT record_key FROM latest WHERE retired) AS erased FROM stored
)
SELECT table_name, partition_code,
       count(*) FILTER (erased) AS removed, count(*) FILTER (NOT erased) AS kept,
       max(record_offset) FILTER (NOT erased) AS last_offset, max(record_offset) + 1 AS next_offset
FROM judged GROUP BY 1, 2
