-- The rows of sound batches in which the key is set and every cell spells its declared type.
WITH batches AS (
  SELECT DISTINCT batch_id, table_name, key_column, column_names, row_cells
  FROM insert_batches JOIN store_tables USING (table_name)
  WHERE list_unique(column_names) = len(column_names)
    AND list_has_all([c.name FOR c IN column_defs], column_names)
    AND list_contains(column_names, key_column)
), batch_rows AS (
  SELECT * EXCLUDE (row_cells), unnest(row_cells) AS cells,
         (generate_subscripts(row_cells, 1) - 1)::INT AS row_no
  FROM batches
), cells AS (
  SELECT batch_id, row_no, table_name, key_column, unnest(column_names) AS name, unnest(cells) AS cell
  FROM batch_rows WHERE len(cells) = len(column_names)
), types AS (
  SELECT table_name, unnest(column_defs, recursive := true) FROM store_tables
), checked AS (
  SELECT *, cell IS NULL OR CASE data_type
    WHEN 'string' THEN true
    WHEN 'bigint' THEN regexp_full_match(cell, '-?[0-9]{1,18}')
    WHEN 'decimal(18,4)' THEN regexp_full_match(cell, '-?[0-9]{1,14}(\.[0-9]{1,4})?')
    WHEN 'boolean' THEN cell IN ('true', 'false')
    WHEN 'timestamp_ntz' THEN length(cell) = 19
      AND try_cast(cell AS TIMESTAMP)::VARCHAR IS NOT DISTINCT FROM cell
    ELSE false END AS is_valid
  FROM cells JOIN types USING (table_name, name)
)
SELECT batch_id, row_no, table_name,
       max(CASE data_type WHEN 'bigint' THEN try_cast(cell AS BIGINT)::VARCHAR ELSE cell END)
         FILTER (name = key_column) AS record_key,
       try_cast(max(cell) FILTER (name = 'amount') AS DECIMAL(18, 4)) AS amount,
       try_cast(max(cell) FILTER (name = 'taken_at') AS TIMESTAMP) AS taken_at,
       try_cast(max(cell) FILTER (name = 'retired') AS BOOLEAN) AS retired
FROM checked GROUP BY 1, 2, 3
HAVING bool_and(is_valid) AND record_key IS NOT NULL
