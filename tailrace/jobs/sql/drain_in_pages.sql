-- Totals per page and partition, when a page is an eighth of the largest partition.
WITH placed AS (
  SELECT *, row_number() OVER (PARTITION BY partition_code ORDER BY record_offset) - 1 AS place
  FROM reading_log
), paged AS (
  SELECT *, place // (max(place) OVER () // 8 + 1) AS page FROM placed
)
SELECT (page + 1)::INT AS round_no, partition_code, count(*) AS records,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       sum(amount)::DECIMAL(28, 4) AS amount_total
FROM paged GROUP BY 1, 2
