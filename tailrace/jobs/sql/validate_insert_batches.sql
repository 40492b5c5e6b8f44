-- The first fault of each raw batch, or 'ok'.
WITH batches AS (
  SELECT *, count(*) AS copies FROM insert_batches GROUP BY ALL
)
SELECT batch_id, copies, coalesce(len(row_cells), 0)::INT AS row_count,
       CASE
         WHEN key_column IS NULL THEN 'unknown_table'
         WHEN coalesce(len(column_names), 0) = 0 THEN 'no_columns'
         WHEN list_count(column_names) < len(column_names)
           OR NOT list_has_all([c.name FOR c IN column_defs], column_names) THEN 'unknown_column'
         WHEN list_unique(column_names) < len(column_names) THEN 'repeated_column'
         WHEN NOT list_contains(column_names, key_column) THEN 'key_omitted'
         WHEN row_count = 0 THEN 'empty'
         WHEN len([1 FOR r IN row_cells IF r IS NULL OR len(r) <> len(column_names)]) > 0
           THEN 'ragged_row'
         WHEN len([1 FOR r IN row_cells IF r[list_position(column_names, key_column)] IS NULL]) > 0
           THEN 'null_key'
         ELSE 'ok'
       END AS verdict
FROM batches LEFT JOIN store_tables USING (table_name)
