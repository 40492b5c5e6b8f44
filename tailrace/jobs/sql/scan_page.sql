-- Per partition, the first two pages of records above billing's cursor.
WITH unread AS (
  SELECT r.*, row_number() OVER (PARTITION BY r.partition_code ORDER BY r.record_offset) - 1 AS place
  FROM reading_log r
  LEFT JOIN reader_cursors c ON c.reader = 'billing' AND c.partition_code = r.partition_code
  WHERE r.record_offset > coalesce(c.record_offset, -1)
), paged AS (
  SELECT *, place // (SELECT read_count FROM readers WHERE reader = 'billing' AND read_count > 0) AS page
  FROM unread
)
SELECT (page + 1)::INT AS page_no, record_key, partition_code, record_offset, reading_id, amount
FROM paged WHERE page < 2
