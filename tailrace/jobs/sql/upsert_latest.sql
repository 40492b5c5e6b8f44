-- Each key's last record, unless that retires it.
WITH latest AS (
  SELECT * FROM device_log
  QUALIFY row_number() OVER (
    PARTITION BY record_key ORDER BY record_offset DESC, partition_code DESC) = 1
)
SELECT * FROM latest WHERE retired IS NOT TRUE
