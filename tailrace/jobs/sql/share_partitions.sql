-- Two instances deliver each partition's first page above the cursor, and three the others.
WITH paged AS (
  SELECT r.*, (row_number() OVER (PARTITION BY r.partition_code ORDER BY r.record_offset) - 1) // (
    SELECT (max(n) + 7) // 8 FROM (SELECT count(*) AS n FROM reading_log GROUP BY partition_code)
  ) AS page
  FROM reading_log r
  LEFT JOIN reader_cursors c ON c.reader = 'archive' AND c.partition_code = r.partition_code
  WHERE r.record_offset > coalesce(c.record_offset, -1)
)
SELECT if(page = 0, 1, 2) AS run_no, partition_code % if(page = 0, 2, 3) AS instance_no,
       greatest(page, 1) AS fetch_no, record_key, partition_code, record_offset, reading_id, amount
FROM paged
