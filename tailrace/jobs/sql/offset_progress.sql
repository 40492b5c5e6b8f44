-- Billing's cursor before and after reading to the end, per declared partition.
WITH declared AS (
  SELECT *, unnest(range(partition_count))::INT AS partition_code FROM store_tables
), starts AS (
  SELECT d.partition_code, coalesce(c.record_offset, -1) AS start_offset
  FROM declared d
  LEFT JOIN reader_cursors c ON c.reader = 'billing' AND c.partition_code = d.partition_code
  WHERE d.table_name = 'reading_log'
)
SELECT s.partition_code, start_offset,
       coalesce(max(r.record_offset), start_offset) AS record_offset,
       count(r.record_offset) AS delivered
FROM starts s
LEFT JOIN reading_log r ON r.partition_code = s.partition_code AND r.record_offset > start_offset
GROUP BY 1, 2
