-- The records that change their key's settings, each valid until the next such record.
WITH openings AS (
  SELECT * FROM device_log
  WINDOW w AS (PARTITION BY record_key ORDER BY record_offset, partition_code)
  QUALIFY row_number() OVER w = 1
    OR site IS DISTINCT FROM lag(site) OVER w
    OR firmware IS DISTINCT FROM lag(firmware) OVER w
    OR retired IS DISTINCT FROM lag(retired) OVER w
)
SELECT record_key, row_number() OVER w AS version_no, site, firmware, retired,
       record_offset AS from_offset, changed_at AS valid_from,
       lead(record_offset) OVER w AS to_offset, lead(changed_at) OVER w AS valid_to,
       lead(record_offset) OVER w IS NULL AS is_current
FROM openings
WINDOW w AS (PARTITION BY record_key ORDER BY record_offset, partition_code)
