"""Table metadata derived from table definitions and from record keys and positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, zeroifnull

from tailrace.functions.positions import KEY, OFFSET, PARTITION

TABLE_PARTITION = ["table_name", PARTITION]


def explode_partitions(df: DataFrame) -> DataFrame:
    """Explode each row that has a `partition_count` into one row per partition."""
    return df.withColumn(PARTITION, expr("explode(sequence(0, partition_count - 1))"))


def generate_partition_codes(spark: SparkSession, partition_count: int) -> DataFrame:
    """Return one row per partition of a single table."""
    codes = spark.range(0, partition_count, numPartitions=1)
    return codes.select(col("id").cast("int").alias(PARTITION))


def offset_range_aggs() -> list[Column]:
    """Return aggregate expressions for the `records` count, `first_offset` and `last_offset`."""
    return [
        count("*").alias("records"),
        F.min(OFFSET).alias("first_offset"),
        F.max(OFFSET).alias("last_offset"),
    ]


def get_offset_ranges(records: DataFrame, *group_columns: str) -> DataFrame:
    """Return the record count and offset range of each group (see `offset_range_aggs`)."""
    return records.groupBy(*group_columns).agg(*offset_range_aggs())


def get_key_ranges(records: DataFrame) -> DataFrame:
    """Return offset ranges per key and partition for replays to seek to. Reads no payload."""
    return get_offset_ranges(records, KEY, PARTITION)


def describe_tables(catalog: DataFrame, positions: DataFrame) -> DataFrame:
    """Return every declared partition with its table's definition and its offset range, if any."""
    ranges = get_offset_ranges(positions, *TABLE_PARTITION)
    return (
        explode_partitions(catalog)
        .join(ranges, TABLE_PARTITION, "left")
        .select(
            *TABLE_PARTITION,
            "key_column",
            "partition_count",
            col("column_defs.name").alias("column_names"),
            zeroifnull("records").alias("records"),
            "first_offset",
            "last_offset",
        )
    )
