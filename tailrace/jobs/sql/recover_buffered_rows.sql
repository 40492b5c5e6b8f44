-- The latest buffered row of each reading that the log lacks.
SELECT reading_id, device_id, taken_at, metric, amount, status, note, writer_id, snapshot_id
FROM writer_buffers ANTI JOIN reading_log USING (reading_id)
WHERE reading_id IS NOT NULL AND device_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY snapshot_id DESC, slot DESC) = 1
