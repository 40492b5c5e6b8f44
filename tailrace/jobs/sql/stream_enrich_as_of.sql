-- Each reading with the latest version of its key at or before its time.
WITH versions AS (
  SELECT * FROM device_log WHERE changed_at IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY record_key, changed_at ORDER BY record_offset DESC, partition_code DESC) = 1
), spans AS (
  SELECT *, lead(changed_at, 1, 'infinity') OVER (PARTITION BY record_key ORDER BY changed_at) AS until
  FROM versions
)
SELECT r.partition_code AS source_partition, r.record_offset AS source_offset, r.record_key,
       taken_at, change_id, site, firmware, retired
FROM reading_log r
LEFT JOIN spans v ON v.record_key = r.record_key AND changed_at <= taken_at AND taken_at < until
