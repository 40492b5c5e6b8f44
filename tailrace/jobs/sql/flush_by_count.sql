-- Each usable writer's arrivals, cut after every flush_count rows.
WITH batched AS (
  SELECT *, (row_number() OVER (PARTITION BY writer_id ORDER BY arrived_at, arrival_id) - 1)
              // coalesce(flush_count, 50000) AS batch_no
  FROM inbound_readings JOIN writers USING (writer_id)
  WHERE coalesce(flush_count, 50000) > 0
)
SELECT writer_id, batch_no, count(*) AS row_count,
       first(arrival_id ORDER BY arrived_at, arrival_id) AS first_arrival_id,
       last(arrival_id ORDER BY arrived_at, arrival_id) AS last_arrival_id
FROM batched GROUP BY 1, 2
