-- Each usable writer's arrivals, grouped by the first tick of its timer after them.
WITH ticked AS (
  SELECT *,
         greatest(epoch_us(arrived_at) - epoch_us(opened_at), 0)
           // 1000 // coalesce(flush_ms, 30000) + 1 AS tick
  FROM inbound_readings JOIN writers USING (writer_id)
  WHERE coalesce(flush_ms, 30000) > 0
)
SELECT writer_id, tick, count(*) AS row_count,
       first(arrival_id ORDER BY arrived_at, arrival_id) AS first_arrival_id,
       last(arrival_id ORDER BY arrived_at, arrival_id) AS last_arrival_id
FROM ticked GROUP BY 1, 2
