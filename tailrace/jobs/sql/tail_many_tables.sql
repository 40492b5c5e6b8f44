-- The unread records of three tables in one shape.
SELECT 'reading_log' AS table_name, r.record_key, r.partition_code, r.record_offset,
       r.reading_id AS row_id, r.taken_at AS event_at
FROM reading_log r
LEFT JOIN reader_cursors c ON c.reader = 'archive' AND c.partition_code = r.partition_code
WHERE r.record_offset > coalesce(c.record_offset, -1)
UNION ALL
SELECT 'device_log', r.record_key, r.partition_code, r.record_offset, r.change_id, r.changed_at
FROM device_log r
LEFT JOIN reader_cursors c ON c.reader = 'registry' AND c.partition_code = r.partition_code
WHERE r.record_offset > coalesce(c.record_offset, -1)
UNION ALL
SELECT 'device_mirror', record_key, partition_code, record_offset, change_id, changed_at
FROM device_mirror
