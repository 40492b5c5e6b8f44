-- Each usable writer's arrivals, grouped by tick and cut again after every flush_count rows.
WITH ticked AS (
  SELECT *, coalesce(flush_count, 50000) AS full_size,
         greatest(epoch_us(arrived_at) - epoch_us(opened_at), 0)
           // 1000 // coalesce(flush_ms, 30000) + 1 AS tick
  FROM inbound_readings JOIN writers USING (writer_id)
  WHERE coalesce(flush_ms, 30000) > 0 AND coalesce(flush_count, 50000) > 0
), cut AS (
  SELECT *, (row_number() OVER (PARTITION BY writer_id, tick ORDER BY arrived_at, arrival_id) - 1)
              // full_size AS piece
  FROM ticked
)
SELECT writer_id, row_number() OVER (PARTITION BY writer_id ORDER BY tick, piece) - 1 AS batch_no,
       tick, CASE WHEN count(*) = full_size THEN 'count' ELSE 'time' END AS reason,
       count(*) AS row_count,
       first(arrival_id ORDER BY arrived_at, arrival_id) AS first_arrival_id,
       last(arrival_id ORDER BY arrived_at, arrival_id) AS last_arrival_id
FROM cut GROUP BY writer_id, tick, piece, full_size
