-- Totals per clock hour and metric.
SELECT date_trunc('hour', taken_at) AS hour_start, metric, count(*) AS records,
       sum(amount)::DECIMAL(28, 4) AS amount_total
FROM reading_log WHERE taken_at IS NOT NULL AND metric IS NOT NULL GROUP BY 1, 2
