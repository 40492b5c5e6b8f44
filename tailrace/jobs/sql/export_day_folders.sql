-- Totals per calendar day of the readings.
SELECT coalesce(strftime(taken_at, '%Y-%m-%d'), 'unknown') AS folder_day, count(*) AS records,
       count(DISTINCT record_key) AS key_count, sum(amount)::DECIMAL(28, 4) AS amount_total
FROM reading_log GROUP BY 1
