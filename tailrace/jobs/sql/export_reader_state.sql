-- Each reader's restart point as one '<partition>_<offset>' text per declared partition.
WITH declared AS (
  SELECT *, unnest(range(partition_count))::INT AS partition_code FROM store_tables
), latest AS (
  SELECT * FROM reader_checkpoints WHERE completed
  QUALIFY checkpoint_id = max(checkpoint_id) OVER (PARTITION BY reader)
), entries AS (
  SELECT checkpoint_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
  FROM latest
), saved AS (
  SELECT checkpoint_id, try_cast(split_part(entry, '_', 1) AS INT) AS partition_code,
         arg_max(try_cast(split_part(entry, '_', 2) AS BIGINT), place) AS record_offset
  FROM entries
  WHERE regexp_full_match(entry, '[0-9]{1,9}_-?[0-9]{1,18}')
  GROUP BY 1, 2
), starts AS (
  SELECT reader, partition_code, record_offset
  FROM saved JOIN latest USING (checkpoint_id)
  UNION ALL
  SELECT reader, partition_code, record_offset FROM reader_cursors
  WHERE record_offset IS NOT NULL AND reader NOT IN (SELECT reader FROM latest)
), points AS (
  SELECT reader, partition_code, coalesce(record_offset, -1) AS start,
         length(ltrim(start::VARCHAR, '-')) <= 18 AS fits
  FROM readers JOIN declared USING (table_name) LEFT JOIN starts USING (reader, partition_code)
)
SELECT reader,
       coalesce(list(partition_code || '_' || start ORDER BY partition_code) FILTER (fits), [])
         AS entries,
       coalesce(list(partition_code ORDER BY partition_code) FILTER (NOT fits), []) AS unsaved
FROM points
GROUP BY reader
