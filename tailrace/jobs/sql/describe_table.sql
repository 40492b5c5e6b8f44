-- Every declared partition with its table's structure and its range of offsets.
WITH declared AS (
  SELECT *, unnest(range(partition_count))::INT AS partition_code FROM store_tables
), positions AS (
  SELECT 'reading_log' AS table_name, partition_code, record_offset FROM reading_log
  UNION ALL SELECT 'device_log', partition_code, record_offset FROM device_log
  UNION ALL SELECT 'device_mirror', partition_code, record_offset FROM device_mirror
)
SELECT table_name, partition_code, key_column, partition_count,
       [c.name FOR c IN column_defs] AS column_names, count(record_offset) AS records,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset
FROM declared LEFT JOIN positions USING (table_name, partition_code)
GROUP BY 1, 2, 3, 4, 5
