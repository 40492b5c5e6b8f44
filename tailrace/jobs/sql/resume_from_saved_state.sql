-- The records above billing's last completed checkpoint or, without one, above its cursor.
WITH latest AS (
  SELECT * FROM reader_checkpoints WHERE reader = 'billing' AND completed
  ORDER BY checkpoint_id DESC LIMIT 1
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
  SELECT partition_code, record_offset FROM saved
  UNION ALL
  SELECT partition_code, record_offset FROM reader_cursors
  WHERE reader = 'billing' AND NOT EXISTS (FROM latest)
)
SELECT r.record_key, r.partition_code, r.record_offset, r.reading_id, r.amount
FROM reading_log r LEFT JOIN starts s USING (partition_code)
WHERE r.record_offset > coalesce(s.record_offset, -1)
