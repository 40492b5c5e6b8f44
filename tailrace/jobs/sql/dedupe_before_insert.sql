-- The distinct keyed payloads that the log does not hold yet.
SELECT reading_id, device_id, taken_at, metric, amount, status, note
FROM inbound_readings WHERE device_id IS NOT NULL
EXCEPT
SELECT reading_id, device_id, taken_at, metric, amount, status, note FROM reading_log
