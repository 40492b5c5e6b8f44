-- The readings that repeat an earlier payload of their partition.
SELECT partition_code, record_offset, reading_id,
       min(record_offset) OVER copies AS original_offset, row_number() OVER copies - 1 AS copy_no
FROM reading_log
WINDOW copies AS (
  PARTITION BY partition_code, reading_id, device_id, taken_at, metric, amount, status, note
  ORDER BY record_offset)
QUALIFY copy_no > 0
