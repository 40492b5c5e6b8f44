-- The keyed rows unchanged, with the map as its sorted entries.
SELECT row_key AS record_key, flag, n, x, amount, on_day, ts, raw_bytes, tags,
       list_sort(map_entries(attrs)) AS attrs, spot
FROM typed_rows WHERE row_key IS NOT NULL
