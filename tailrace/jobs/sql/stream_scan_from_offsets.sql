-- The records above billing's cursor.
SELECT r.*
FROM reading_log r
LEFT JOIN reader_cursors c ON c.reader = 'billing' AND c.partition_code = r.partition_code
WHERE r.record_offset > coalesce(c.record_offset, -1)
