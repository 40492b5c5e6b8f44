-- Each key's readings, split wherever more than 30 minutes pass between two.
WITH marked AS (
  SELECT *, epoch_us(taken_at) - lag(epoch_us(taken_at)) OVER in_time > 1800000000 AS opens
  FROM reading_log WHERE taken_at IS NOT NULL
  WINDOW in_time AS (PARTITION BY record_key ORDER BY taken_at)
), numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY record_key ORDER BY taken_at) AS session_no
  FROM marked
)
SELECT record_key, min(taken_at) AS first_taken_at, max(taken_at) AS last_taken_at,
       count(*) AS records, sum(amount)::DECIMAL(28, 4) AS amount_total
FROM numbered GROUP BY record_key, session_no
