"""DataFrame operators to validate reader cursors, measure lag and derive cursors in bulk.

`cursors` has one row per `reader` and partition with the last offset read. `readers` maps
each reader to its table, `catalog` holds the table definitions, and `positions` lists the stored
records by `table_name`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    desc,
    greatest,
    least,
    lit,
    when,
)

from tailrace.errors import require_positive
from tailrace.functions.arithmetic import ceil_div
from tailrace.functions.positions import (
    BEGINNING,
    OFFSET,
    PARTITION,
    POSITION,
    Cursor,
    collect_cursor,
)
from tailrace.operators.catalog import (
    TABLE_PARTITION,
    explode_partitions,
    get_offset_ranges,
)
from tailrace.plans.offset_index import count_offsets_above
from tailrace.plans.skew import broadcast_if_small
from tailrace.plans.windows import fill_missing_steps

READER_PARTITION = ["reader", PARTITION]


def get_reader_partitions(readers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per reader and partition, for readers whose table is in the catalog."""
    return explode_partitions(
        readers.join(_get_partition_counts(catalog), "table_name")
    )


def get_start_offsets(
    readers: DataFrame, catalog: DataFrame, cursors: DataFrame
) -> DataFrame:
    """Return `get_reader_partitions` with the `start_offset` from each reader's cursor."""
    entries = get_reader_partitions(readers, catalog).join(
        cursors, READER_PARTITION, "left"
    )
    return entries.withColumn("start_offset", coalesce(OFFSET, lit(BEGINNING))).drop(
        OFFSET
    )


def get_min_cursor(start_offsets: DataFrame) -> Cursor:
    """Return the minimum offset per partition, given `get_start_offsets` rows for one table."""
    return collect_cursor(
        start_offsets.groupBy(PARTITION).agg(F.min("start_offset").alias(OFFSET))
    )


def cursor_verdicts(
    cursors: DataFrame, readers: DataFrame, catalog: DataFrame, positions: DataFrame
) -> DataFrame:
    """Add a `verdict` to each cursor entry: `ok`, or the reason resuming from it may be unsafe."""
    offset = col(OFFSET)
    verdict = (
        when(col("table_name").isNull(), "unknown_reader")
        .when(col("partition_count").isNull(), "unknown_table")
        .when(
            ~col(PARTITION).between(0, col("partition_count") - 1), "unknown_partition"
        )
        .when(offset.isNull() | (offset == BEGINNING), "unset")
        .when(offset < BEGINNING, "negative")
        .when(col("last_offset").isNull() | (offset > col("last_offset")), "past_end")
        .when(offset < col("first_offset") - 1, "trimmed")
        .otherwise("ok")
    )
    ranges = broadcast_if_small(get_offset_ranges(positions, *TABLE_PARTITION))
    return (
        cursors.join(readers, "reader", "left")
        .join(_get_partition_counts(catalog), "table_name", "left")
        .join(ranges, TABLE_PARTITION, "left")
        .select("reader", *POSITION, verdict.alias("verdict"))
    )


def compute_reader_lag(start_offsets: DataFrame, positions: DataFrame) -> DataFrame:
    """Count the unread records, and the fetches needed to catch up, per `get_start_offsets` row."""
    fetches = when(col("read_count") > 0, ceil_div(col("unread"), col("read_count")))
    return count_offsets_above(
        start_offsets, positions, TABLE_PARTITION, "start_offset", "unread"
    ).select(
        *READER_PARTITION,
        "start_offset",
        "end_offset",
        "unread",
        fetches.alias("fetches"),
    )


def compute_daily_cursors(
    records: DataFrame, time_column: str, first_day: date, days: int
) -> DataFrame:
    """For each of `days` days, compute the highest cursor that skips no record from that day on.

    Returns one row per `from_day` and partition; `wanted` counts the records of that day or later.
    Each record is aggregated once, by day, and the days are then accumulated in reverse order.
    """
    require_positive(days=days)
    day_no = least(
        greatest(datediff(time_column, lit(first_day)), lit(-1)), lit(days - 1)
    )
    daily_ranges = get_offset_ranges(
        records.withColumn("day_no", day_no), PARTITION, "day_no"
    )
    partition_window = Window.partitionBy(PARTITION)
    reverse_window = partition_window.orderBy(desc("day_no"))
    cursor = coalesce(
        F.min("first_offset").over(reverse_window) - 1,
        F.max("last_offset").over(partition_window),
    )
    daily_cursors = fill_missing_steps(
        daily_ranges, PARTITION, "day_no", -1, days - 1
    ).select(
        date_add(lit(first_day), "day_no").alias("from_day"),
        PARTITION,
        cursor.alias(OFFSET),
        coalesce(F.sum("records").over(reverse_window), lit(0)).alias("wanted"),
    )
    return daily_cursors.filter(col("from_day") >= first_day)


def compute_replay_costs(cursors: DataFrame, records: DataFrame) -> DataFrame:
    """Count the `replayed` and `unwanted` records for each `compute_daily_cursors` row.

    Timestamps may be out of offset order, so a replay also includes late-arriving records from
    earlier days.
    """
    replays = count_offsets_above(cursors, records, [PARTITION], OFFSET, "replayed")
    return replays.selectExpr(
        "from_day", *POSITION, "replayed", "replayed - wanted AS unwanted"
    )


def _get_partition_counts(catalog: DataFrame) -> DataFrame:
    return broadcast_if_small(catalog.select("table_name", "partition_count"))
