-- The events as a four-partition table by user, above the cursor {0: 99, 2: 1999}.
WITH log AS (
  SELECT user_id::VARCHAR AS record_key, ((user_id % 4 + 4) % 4)::INT AS partition_code,
         row_number() OVER (
           PARTITION BY (user_id % 4 + 4) % 4
           ORDER BY event_id, ts NULLS FIRST, user_id, event_type NULLS FIRST,
                    value NULLS FIRST, props NULLS FIRST) - 1 AS record_offset,
         event_id, ts, user_id, event_type, value, props
  FROM events WHERE user_id IS NOT NULL
)
SELECT * FROM log
WHERE record_offset > CASE partition_code WHEN 0 THEN 99 WHEN 2 THEN 1999 ELSE -1 END
