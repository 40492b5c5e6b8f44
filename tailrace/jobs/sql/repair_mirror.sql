-- The source's last versions that are not the mirror's last versions too.
WITH wanted AS (
  SELECT * FROM device_log
  QUALIFY row_number() OVER (
    PARTITION BY record_key ORDER BY record_offset DESC, partition_code DESC) = 1
), found AS (
  SELECT * FROM device_mirror
  QUALIFY row_number() OVER (
    PARTITION BY record_key ORDER BY record_offset DESC, partition_code DESC) = 1
), lacking AS (
  SELECT * EXCLUDE (partition_code, record_offset) FROM wanted
  EXCEPT SELECT * EXCLUDE (partition_code, record_offset) FROM found
)
SELECT record_key,
       CASE WHEN record_key IN (SELECT record_key FROM found) THEN 'stale' ELSE 'absent' END AS reason,
       change_id, device_id, changed_at, site, firmware, retired
FROM lacking
