-- The records above archive's cursor and at or below billing's.
SELECT r.*
FROM reading_log r
LEFT JOIN reader_cursors a ON a.reader = 'archive' AND a.partition_code = r.partition_code
LEFT JOIN reader_cursors b ON b.reader = 'billing' AND b.partition_code = r.partition_code
WHERE r.record_offset > coalesce(a.record_offset, -1)
  AND r.record_offset <= coalesce(b.record_offset, -1)
