-- The arrivals of writers with a sound column list, reduced to the columns in that list.
SELECT CASE WHEN list_contains(insert_columns, 'reading_id') THEN reading_id END AS reading_id,
       CASE WHEN list_contains(insert_columns, 'device_id') THEN device_id END AS device_id,
       CASE WHEN list_contains(insert_columns, 'taken_at') THEN taken_at END AS taken_at,
       CASE WHEN list_contains(insert_columns, 'metric') THEN metric END AS metric,
       CASE WHEN list_contains(insert_columns, 'amount') THEN amount END AS amount,
       CASE WHEN list_contains(insert_columns, 'status') THEN status END AS status,
       CASE WHEN list_contains(insert_columns, 'note') THEN note END AS note
FROM inbound_readings JOIN writers USING (writer_id)
WHERE inbound_readings.device_id IS NOT NULL
  AND list_contains(insert_columns, 'device_id')
  AND list_unique(insert_columns) = len(insert_columns)
  AND list_has_all(['reading_id', 'device_id', 'taken_at', 'metric', 'amount', 'status', 'note'],
                   insert_columns)
