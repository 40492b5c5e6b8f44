-- Per declared partition of the readings: records, keys, the top key and the relative load.
WITH declared AS (
  SELECT *, unnest(range(partition_count))::INT AS partition_code FROM store_tables
), key_sizes AS (
  SELECT partition_code, record_key, count(*) AS size FROM reading_log GROUP BY 1, 2
), loads AS (
  SELECT partition_code, coalesce(sum(size), 0)::BIGINT AS records, count(record_key) AS key_count,
         first(record_key ORDER BY size DESC, record_key) AS top_key,
         coalesce(max(size), 0) AS top_key_records
  FROM declared LEFT JOIN key_sizes USING (partition_code)
  WHERE table_name = 'reading_log' GROUP BY 1
)
SELECT *, CASE WHEN records = 0 THEN 0 ELSE records / avg(records) OVER () END AS load_ratio
FROM loads
