-- The records above each reader's cursor, per declared partition.
WITH declared AS (
  SELECT *, unnest(range(partition_count))::INT AS partition_code FROM store_tables
), positions AS (
  SELECT 'reading_log' AS table_name, partition_code, record_offset FROM reading_log
  UNION ALL SELECT 'device_log', partition_code, record_offset FROM device_log
  UNION ALL SELECT 'device_mirror', partition_code, record_offset FROM device_mirror
), counted AS (
  SELECT *, count(*) OVER onward AS from_here, max(record_offset) OVER onward AS end_offset
  FROM positions
  WINDOW onward AS (PARTITION BY table_name, partition_code ORDER BY record_offset DESC)
), starts AS (
  SELECT reader, read_count, table_name, partition_code, end_offset,
         coalesce(record_offset, -1) AS start_offset
  FROM readers
  JOIN declared USING (table_name)
  LEFT JOIN reader_cursors USING (reader, partition_code)
  LEFT JOIN (SELECT DISTINCT table_name, partition_code, end_offset FROM counted)
    USING (table_name, partition_code)
)
SELECT reader, s.partition_code, start_offset, s.end_offset, coalesce(from_here, 0) AS unread,
       CASE WHEN read_count > 0 THEN (unread + read_count - 1) // read_count END AS fetches
FROM starts s
ASOF LEFT JOIN counted c
  ON c.table_name = s.table_name AND c.partition_code = s.partition_code
  AND s.start_offset < c.record_offset
