-- The payloads that occur more often in one table than in the other.
SELECT change_id, device_id, changed_at, site, firmware, retired,
       count(*) FILTER (in_source) AS source_copies, count(*) FILTER (NOT in_source) AS mirror_copies,
       CASE WHEN mirror_copies = 0 THEN 'missing' WHEN source_copies = 0 THEN 'foreign'
            WHEN mirror_copies > source_copies THEN 'surplus' ELSE 'short' END AS verdict
FROM (SELECT *, true AS in_source FROM device_log UNION ALL SELECT *, false FROM device_mirror)
GROUP BY 1, 2, 3, 4, 5, 6 HAVING source_copies <> mirror_copies
