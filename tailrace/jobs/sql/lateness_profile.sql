-- How far the readings run behind the latest time so far in their partition, by band.
WITH measured AS (
  SELECT partition_code,
         max(epoch_us(taken_at)) OVER (PARTITION BY partition_code ORDER BY record_offset)
           - epoch_us(taken_at) AS lateness
  FROM reading_log
)
SELECT partition_code,
       CASE WHEN lateness IS NULL THEN 'no_time'
            WHEN lateness = 0 THEN 'in_order'
            WHEN lateness <= 60000000 THEN 'minute'
            WHEN lateness <= 3600000000 THEN 'hour'
            WHEN lateness <= 86400000000 THEN 'day' ELSE 'older' END AS band,
       count(*) AS records, max(lateness) AS worst_micros
FROM measured GROUP BY 1, 2
