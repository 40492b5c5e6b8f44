-- Totals per key over all keyed arrivals.
SELECT device_id::VARCHAR AS record_key, count(*) AS records,
       sum(amount)::DECIMAL(28, 4) AS amount_total, max(taken_at) AS last_taken_at
FROM inbound_readings WHERE device_id IS NOT NULL GROUP BY 1
