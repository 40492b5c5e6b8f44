-- The latest arrival of each reading, totalled by day and by its device's last site.
WITH current_rows AS (
  SELECT * FROM inbound_readings
  WHERE device_id IS NOT NULL AND reading_id IS NOT NULL AND taken_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY device_id, reading_id
                             ORDER BY arrived_at DESC, arrival_id DESC) = 1
), sites AS (
  SELECT device_id, site FROM device_log
  QUALIFY row_number() OVER (PARTITION BY device_id
                             ORDER BY record_offset DESC, partition_code DESC) = 1
)
SELECT taken_at::DATE AS on_day, site, count(*) AS readings, count(DISTINCT device_id) AS devices,
       sum(amount)::DECIMAL(28, 4) AS amount_total
FROM current_rows LEFT JOIN sites USING (device_id)
GROUP BY 1, 2
