-- Where each key's records lie.
SELECT record_key, partition_code, count(*) AS records,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset
FROM reading_log GROUP BY 1, 2
