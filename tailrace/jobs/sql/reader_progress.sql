-- Each completed checkpoint against its reader's previous one.
WITH completed AS (
  SELECT *, lag(checkpoint_id) OVER (PARTITION BY reader ORDER BY checkpoint_id) AS previous_id
  FROM reader_checkpoints WHERE completed
), entries AS (
  SELECT checkpoint_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
  FROM completed
), saved AS (
  SELECT checkpoint_id, try_cast(split_part(entry, '_', 1) AS INT) AS partition_code,
         arg_max(try_cast(split_part(entry, '_', 2) AS BIGINT), place) AS record_offset
  FROM entries
  WHERE regexp_full_match(entry, '[0-9]{1,9}_-?[0-9]{1,18}')
  GROUP BY 1, 2
), moves AS (
  SELECT c.checkpoint_id, reader, previous_id, later.record_offset - earlier.record_offset AS move
  FROM completed c
  LEFT JOIN saved later ON later.checkpoint_id = c.checkpoint_id
  LEFT JOIN saved earlier
    ON earlier.checkpoint_id = previous_id AND earlier.partition_code = later.partition_code
  WHERE previous_id IS NOT NULL
)
SELECT checkpoint_id, reader, previous_id,
       coalesce(sum(move) FILTER (move > 0), 0)::BIGINT AS advanced,
       count(*) FILTER (move < 0) AS rewound_partitions,
       CASE WHEN rewound_partitions > 0 THEN 'rewound'
            WHEN advanced > 0 THEN 'moving' ELSE 'stalled' END AS verdict
FROM moves GROUP BY 1, 2, 3
