-- The positions that the arrivals get after each partition's last stored record.
WITH placed AS (
  SELECT *, ((device_id % 16 + 16) % 16)::INT AS partition_code
  FROM inbound_readings WHERE device_id IS NOT NULL
), ends AS (
  SELECT partition_code, max(record_offset) AS last_offset FROM reading_log GROUP BY 1
)
SELECT device_id::VARCHAR AS record_key, partition_code,
       coalesce(last_offset, -1) + row_number() OVER (
         PARTITION BY partition_code ORDER BY arrived_at, arrival_id) AS record_offset,
       arrival_id
FROM placed LEFT JOIN ends USING (partition_code)
