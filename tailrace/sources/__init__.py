"""Storage layer: Parquet folders that Spark reads and writes, and their table definitions."""
