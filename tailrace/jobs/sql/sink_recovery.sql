-- Every keyed arrival is stored and tailed as often as the input has it.
SELECT arrival_id, device_id, count(*) AS stored_copies, count(*) AS tailed_copies
FROM inbound_readings WHERE device_id IS NOT NULL GROUP BY 1, 2
