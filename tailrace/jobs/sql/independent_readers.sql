-- For each of the two readers, the records above its own cursor.
SELECT 'billing' AS reader, r.record_key, r.partition_code, r.record_offset, r.reading_id, r.amount
FROM reading_log r
LEFT JOIN reader_cursors c ON c.reader = 'billing' AND c.partition_code = r.partition_code
WHERE r.record_offset > coalesce(c.record_offset, -1)
UNION ALL
SELECT 'archive', r.record_key, r.partition_code, r.record_offset, r.reading_id, r.amount
FROM reading_log r
LEFT JOIN reader_cursors c ON c.reader = 'archive' AND c.partition_code = r.partition_code
WHERE r.record_offset > coalesce(c.record_offset, -1)
