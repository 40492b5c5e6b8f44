-- The readings whose status differs from the one before in their key and partition.
SELECT record_key, partition_code, record_offset, status,
       lag(status) OVER series AS previous_status, lag(record_offset) OVER series AS previous_offset
FROM reading_log WHERE status IS NOT NULL
WINDOW series AS (PARTITION BY record_key, partition_code ORDER BY record_offset)
QUALIFY status <> previous_status
