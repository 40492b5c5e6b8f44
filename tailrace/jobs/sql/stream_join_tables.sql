-- For each change, the faults of its key in the next six hours.
SELECT d.record_key, d.partition_code, d.record_offset, changed_at,
       count(taken_at) AS faults, min(taken_at) AS first_fault_at
FROM device_log d
LEFT JOIN reading_log r
  ON r.record_key = d.record_key AND r.status = 'fault'
  AND taken_at >= changed_at AND taken_at < changed_at + INTERVAL 6 HOUR
GROUP BY 1, 2, 3, 4
