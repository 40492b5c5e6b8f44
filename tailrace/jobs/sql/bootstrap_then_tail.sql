-- The devices in use as of registry's cursor, then every record above it.
WITH passed AS (
  SELECT r.* FROM device_log r JOIN reader_cursors c USING (partition_code)
  WHERE c.reader = 'registry' AND r.record_offset <= c.record_offset
), latest AS (
  SELECT * FROM passed
  QUALIFY row_number() OVER (
    PARTITION BY record_key ORDER BY record_offset DESC, partition_code DESC) = 1
)
SELECT 'snapshot' AS phase, * FROM latest WHERE retired IS NOT TRUE
UNION ALL
SELECT 'tail', r.*
FROM device_log r
LEFT JOIN reader_cursors c ON c.reader = 'registry' AND c.partition_code = r.partition_code
WHERE r.record_offset > coalesce(c.record_offset, -1)
