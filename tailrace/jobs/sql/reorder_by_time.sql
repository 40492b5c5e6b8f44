-- A reading is late if its partition has already shown a time more than an hour after its own.
WITH routed AS (
  SELECT partition_code, record_offset AS source_offset, record_key, taken_at,
         CASE WHEN taken_at IS NULL THEN 'no_time'
              WHEN taken_at < max(taken_at) OVER (PARTITION BY partition_code ORDER BY record_offset)
                              - INTERVAL 1 HOUR THEN 'late'
              ELSE 'ordered' END AS route
  FROM reading_log
)
SELECT *, CASE WHEN route = 'ordered' THEN
  row_number() OVER (PARTITION BY partition_code, route ORDER BY taken_at, source_offset) - 1
END AS record_offset
FROM routed
