-- All readings of the devices in use, under each device's current site.
WITH current_versions AS (
  SELECT * FROM device_log
  QUALIFY row_number() OVER (PARTITION BY record_key
                             ORDER BY record_offset DESC, partition_code DESC) = 1
), per_key AS (
  SELECT record_key, count(*) AS readings, sum(amount) AS amount FROM reading_log GROUP BY 1
)
SELECT site, count(*) AS devices, coalesce(sum(readings), 0)::BIGINT AS readings,
       sum(amount)::DECIMAL(28, 4) AS amount_total
FROM current_versions LEFT JOIN per_key USING (record_key)
WHERE retired IS NOT TRUE
GROUP BY site
