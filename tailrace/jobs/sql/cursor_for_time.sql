-- Per day and partition, the cursor just below the first record of that day or later.
WITH judged AS (
  SELECT *, coalesce(taken_at >= from_day, false) AS wanted
  FROM (SELECT partition_code, record_offset, taken_at,
               DATE '2025-03-03' + unnest(range(28))::INT AS from_day
        FROM reading_log)
), cursors AS (
  SELECT from_day, partition_code,
         coalesce(min(record_offset) FILTER (wanted) - 1, max(record_offset)) AS start_offset
  FROM judged GROUP BY 1, 2
)
SELECT from_day, partition_code, start_offset AS record_offset,
       count(*) FILTER (j.record_offset > start_offset) AS replayed,
       count(*) FILTER (j.record_offset > start_offset AND NOT wanted) AS unwanted
FROM cursors JOIN judged j USING (from_day, partition_code)
GROUP BY 1, 2, 3
