-- Each reader's cursor on 32 new partitions: just below its first unread record.
WITH moved AS (
  SELECT partition_code AS old_partition, record_offset AS old_offset,
         ((device_id % 32 + 32) % 32)::INT AS new_partition,
         row_number() OVER (
           PARTITION BY new_partition ORDER BY record_offset, partition_code) - 1 AS new_offset
  FROM reading_log
), wanted AS (
  SELECT reader, unnest(range(32))::INT AS new_partition FROM readers WHERE table_name = 'reading_log'
), judged AS (
  SELECT w.reader, new_partition, new_offset, old_offset <= coalesce(c.record_offset, -1) AS is_read
  FROM wanted w
  LEFT JOIN moved USING (new_partition)
  LEFT JOIN reader_cursors c ON c.reader = w.reader AND c.partition_code = old_partition
), cursors AS (
  SELECT reader, new_partition,
         coalesce(min(new_offset) FILTER (NOT is_read) - 1, max(new_offset), -1) AS record_offset
  FROM judged GROUP BY 1, 2
)
SELECT reader, new_partition AS partition_code, record_offset,
       count(*) FILTER (is_read AND new_offset > record_offset) AS reread
FROM cursors JOIN judged USING (reader, new_partition)
GROUP BY 1, 2, 3
