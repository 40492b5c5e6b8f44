-- Alerts, notes, and the readings that are neither, each with its own columns.
SELECT 'alerts' AS target, partition_code AS source_partition, record_offset AS source_offset,
       record_key, status, amount, NULL::VARCHAR AS note
FROM reading_log WHERE status IN ('warn', 'fault')
UNION ALL
SELECT 'notes', partition_code, record_offset, record_key, NULL, NULL, note
FROM reading_log WHERE note IS NOT NULL
UNION ALL
SELECT 'plain', partition_code, record_offset, record_key, NULL, amount, NULL
FROM reading_log WHERE note IS NULL AND (status IN ('warn', 'fault')) IS NOT TRUE
