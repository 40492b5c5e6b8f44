"""Rebuild a table with a different partition count and migrate its readers' cursors."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tailrace.functions.positions import (
    OFFSET,
    PARTITION,
    as_source_rows,
    lookup_by_partition,
)
from tailrace.operators.catalog import explode_partitions
from tailrace.operators.cursors import READER_PARTITION
from tailrace.operators.inserts import insert
from tailrace.plans.offset_index import offset_block
from tailrace.plans.skew import broadcast_if_small
from tailrace.plans.windows import aggregate_as_of, lowest, total
from tailrace.sources.dataset import ExportedTable
from tailrace.sources.store import Store
from tailrace.sources.structure import SOURCE_ORDER, with_source_position
from tailrace.sources.table import Table


def rebuild(
    source: Table | ExportedTable, store: Store, name: str, partition_count: int
) -> Table:
    """Copy `source` into a new table with `partition_count` partitions; safe to retry.

    Keys and record order are preserved, and each record stores its source partition and offset.
    """
    snapshot = source.snapshot()
    columns = with_source_position(snapshot.structure.columns)
    structure = replace(
        snapshot.structure, columns=columns, partition_count=partition_count
    )
    rebuilt = store.declare(name, structure)
    df = as_source_rows(snapshot.read())
    insert(rebuilt, df, order_by=SOURCE_ORDER, writer="rebuild", keep_placement=True)
    return rebuilt


def translate_cursors(rebuilt: Table, start_offsets: DataFrame) -> DataFrame:
    """Convert the old table's `get_start_offsets` output into cursors on a freshly `rebuilt` one.

    A new partition interleaves old ones, so it mixes read and unread records. The new cursor
    stops before the first unread record, and `reread` counts the already consumed records
    above it that will be redelivered.
    """
    snapshot = rebuilt.snapshot()
    pair_columns = ["source_partition", PARTITION]
    # Negate offsets so that the records above a cursor fall at or before its as-of point.
    records = snapshot.read().select(
        *pair_columns, (-col("source_offset")).alias("point"), OFFSET
    )
    partition_pairs = broadcast_if_small(records.select(*pair_columns).distinct())
    as_of_points = start_offsets.selectExpr(
        "reader", f"{PARTITION} AS source_partition", "-1 - start_offset AS point"
    )
    unread = aggregate_as_of(
        as_of_points.join(partition_pairs, "source_partition"),
        records,
        pair_columns,
        "point",
        offset_block("point"),
        unread=total(when(col(OFFSET).isNotNull(), 1)),
        first_unread=lowest(col(OFFSET)),
    )
    partition_count = lit(snapshot.structure.partition_count).alias("partition_count")
    all_partitions = explode_partitions(
        start_offsets.select("reader", partition_count).distinct()
    )
    partition_size = lookup_by_partition(snapshot.next_offsets, 0)
    resume_at = coalesce(F.min("first_unread"), partition_size)
    return (
        unread.unionByName(all_partitions, allowMissingColumns=True)
        .groupBy(*READER_PARTITION)
        .agg(
            (resume_at - 1).alias(OFFSET),
            (partition_size - resume_at - coalesce(F.sum("unread"), lit(0))).alias(
                "reread"
            ),
        )
    )
