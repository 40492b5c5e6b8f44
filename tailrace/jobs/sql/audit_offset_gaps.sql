-- The unused offsets between neighbouring records.
WITH positions AS (
  SELECT 'reading_log' AS table_name, partition_code, record_offset FROM reading_log
  UNION ALL SELECT 'device_log', partition_code, record_offset FROM device_log
  UNION ALL SELECT 'device_mirror', partition_code, record_offset FROM device_mirror
), neighbours AS (
  SELECT *, lag(record_offset) OVER (
              PARTITION BY table_name, partition_code ORDER BY record_offset) AS previous
  FROM positions
)
SELECT table_name, partition_code, previous + 1 AS gap_start, record_offset - 1 AS gap_end,
       record_offset - previous - 1 AS missing
FROM neighbours WHERE missing > 0
