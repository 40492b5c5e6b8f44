-- Totals per key over all readings.
SELECT record_key, count(*) AS records, count(amount) AS amounts,
       sum(amount)::DECIMAL(28, 4) AS amount_total,
       min(amount) AS amount_min, max(amount) AS amount_max, max(taken_at) AS last_taken_at
FROM reading_log GROUP BY 1
