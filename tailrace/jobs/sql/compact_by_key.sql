-- The records above registry's cursor, and each key's last record in each partition.
SELECT r.*
FROM device_log r
LEFT JOIN reader_cursors c ON c.reader = 'registry' AND c.partition_code = r.partition_code
QUALIFY r.record_offset > coalesce(c.record_offset, -1)
     OR r.record_offset = max(r.record_offset) OVER (PARTITION BY r.partition_code, record_key)
