-- The difference between the devices in use at registry's cursor and now.
WITH passed AS (
  SELECT r.* FROM device_log r JOIN reader_cursors c USING (partition_code)
  WHERE c.reader = 'registry' AND r.record_offset <= c.record_offset
), earlier AS (
  SELECT * FROM passed
  QUALIFY row_number() OVER (
    PARTITION BY record_key ORDER BY record_offset DESC, partition_code DESC) = 1
    AND retired IS NOT TRUE
), later AS (
  SELECT * FROM device_log
  QUALIFY row_number() OVER (
    PARTITION BY record_key ORDER BY record_offset DESC, partition_code DESC) = 1
    AND retired IS NOT TRUE
)
SELECT record_key,
       CASE WHEN e.record_offset IS NULL THEN 'insert'
            WHEN l.record_offset IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       e.site AS old_site, e.firmware AS old_firmware, l.site AS new_site, l.firmware AS new_firmware
FROM earlier e FULL JOIN later l USING (record_key)
WHERE change_type <> 'update'
   OR e.site IS DISTINCT FROM l.site OR e.firmware IS DISTINCT FROM l.firmware
