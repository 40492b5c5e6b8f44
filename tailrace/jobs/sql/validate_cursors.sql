-- The first fault of each cursor entry, or 'ok'.
WITH positions AS (
  SELECT 'reading_log' AS table_name, partition_code, record_offset FROM reading_log
  UNION ALL SELECT 'device_log', partition_code, record_offset FROM device_log
  UNION ALL SELECT 'device_mirror', partition_code, record_offset FROM device_mirror
), ranges AS (
  SELECT table_name, partition_code, min(record_offset) AS lowest, max(record_offset) AS highest
  FROM positions GROUP BY 1, 2
)
SELECT reader, partition_code, record_offset,
       CASE
         WHEN read_count IS NULL THEN 'unknown_reader'
         WHEN partition_count IS NULL THEN 'unknown_table'
         WHEN partition_code < 0 OR partition_code >= partition_count THEN 'unknown_partition'
         WHEN coalesce(record_offset, -1) = -1 THEN 'unset'
         WHEN record_offset < -1 THEN 'negative'
         WHEN highest IS NULL OR record_offset > highest THEN 'past_end'
         WHEN lowest - record_offset > 1 THEN 'trimmed'
         ELSE 'ok'
       END AS verdict
FROM reader_cursors
LEFT JOIN readers USING (reader)
LEFT JOIN store_tables USING (table_name)
LEFT JOIN ranges USING (table_name, partition_code)
