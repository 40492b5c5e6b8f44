-- Four partitions, each above its offset in archive's cursor.
SELECT r.*
FROM reading_log r
LEFT JOIN reader_cursors c ON c.reader = 'archive' AND c.partition_code = r.partition_code
WHERE r.record_offset > coalesce(c.record_offset, -1) AND r.partition_code IN (2, 5, 9, 13)
