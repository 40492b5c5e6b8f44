-- What two runs deliver when the first fortnight has 8 partitions and the rest 16.
WITH runs AS (
  SELECT *, CASE WHEN arrived_at < TIMESTAMP '2025-03-17' THEN 1 ELSE 2 END AS run_no, 8 * run_no AS n
  FROM inbound_readings WHERE device_id IS NOT NULL
), totals AS (
  SELECT run_no, ((device_id % n + n) % n)::INT AS partition_code, count(*) AS records,
         sum(amount)::DECIMAL(28, 4) AS amount_total
  FROM runs GROUP BY 1, 2
)
SELECT run_no, partition_code, records,
       (sum(records) OVER so_far - records)::BIGINT AS first_offset,
       (sum(records) OVER so_far - 1)::BIGINT AS last_offset, amount_total
FROM totals WINDOW so_far AS (PARTITION BY partition_code ORDER BY run_no)
