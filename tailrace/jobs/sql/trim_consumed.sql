-- Per partition, the records at or below and above the slowest cursor that holds data.
WITH holders AS (
  SELECT reader, unnest(range(partition_count))::INT AS partition_code
  FROM readers JOIN store_tables USING (table_name)
  WHERE table_name = 'reading_log' AND holds_data
), slowest AS (
  SELECT partition_code, min(coalesce(record_offset, -1)) AS held
  FROM holders LEFT JOIN reader_cursors USING (reader, partition_code) GROUP BY 1
), judged AS (
  SELECT *, coalesce(held, -1) AS safe_offset FROM reading_log LEFT JOIN slowest USING (partition_code)
)
SELECT partition_code, safe_offset,
       count(*) FILTER (record_offset <= safe_offset) AS removed,
       count(*) FILTER (record_offset > safe_offset) AS kept,
       min(record_offset) FILTER (record_offset > safe_offset) AS first_offset
FROM judged GROUP BY 1, 2
