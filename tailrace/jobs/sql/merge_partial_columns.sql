-- Per key and column, the value of the last usable row that names it, else the logged one.
WITH logged AS (
  SELECT * FROM device_log
  QUALIFY row_number() OVER (
    PARTITION BY record_key ORDER BY record_offset DESC, partition_code DESC) = 1
), batches AS (
  SELECT DISTINCT * FROM insert_batches
  WHERE table_name = 'device_log' AND list_unique(column_names) = len(column_names)
), batch_rows AS (
  SELECT batch_id, column_names, unnest(row_cells) AS cells, generate_subscripts(row_cells, 1) AS place
  FROM batches
), updates AS (
  SELECT cells[list_position(column_names, 'device_id')] AS record_key, count(*) AS applied,
         last([cells[list_position(column_names, 'site')]] ORDER BY batch_id, place)
           FILTER (list_contains(column_names, 'site')) AS sites,
         last([cells[list_position(column_names, 'firmware')]] ORDER BY batch_id, place)
           FILTER (list_contains(column_names, 'firmware')) AS firmwares
  FROM batch_rows
  WHERE len(cells) = len(column_names) AND regexp_full_match(record_key, '-?[0-9]{1,18}')
  GROUP BY 1
)
SELECT record_key,
       CASE WHEN sites IS NULL THEN site ELSE sites[1] END AS site,
       CASE WHEN firmwares IS NULL THEN firmware ELSE firmwares[1] END AS firmware,
       coalesce(applied, 0) AS applied
FROM logged FULL JOIN updates USING (record_key)
