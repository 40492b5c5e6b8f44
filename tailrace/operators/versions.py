"""Operators for versioned tables, where each record is a full snapshot of its key's state.

The latest record for a key is its current version. A true value in the boolean tombstone
column marks the key as deleted; null is treated as false.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from tailrace.functions.arithmetic import MINUTE, to_epoch_micros, int_div
from tailrace.functions.positions import (
    KEY,
    OFFSET,
    PARTITION,
    SavedCursor,
    after,
    recency_sort_key,
)
from tailrace.plans.offset_index import offset_block
from tailrace.plans.skew import find_groups, bloom_prefilter
from tailrace.plans.windows import SplitWindow, aggregate_as_of, highest, lowest, total


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record per key. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [name for name in records.columns if name != KEY]
    latest = records.groupBy(KEY).agg(
        max_by(struct(*value_cols), recency_sort_key()).alias("_last")
    )
    return latest.select(KEY, "_last.*").select(*records.columns)


def is_deleted(tombstone: str) -> Column:
    """Return whether the record is a tombstone."""
    return coalesce(col(tombstone), lit(False))


def get_current_rows(records: DataFrame, tombstone: str) -> DataFrame:
    """Return the latest record for each key, excluding deleted keys."""
    return get_latest_records(records).filter(~is_deleted(tombstone))


def get_deleted_keys(records: DataFrame, tombstone: str) -> DataFrame:
    """Return the keys whose latest record is a tombstone."""
    tombstone_flags = records.select(KEY, PARTITION, OFFSET, tombstone)
    return get_latest_records(tombstone_flags).filter(is_deleted(tombstone)).select(KEY)


def compute_net_changes(
    records: DataFrame, since: SavedCursor, tracked_cols: Sequence[str], tombstone: str
) -> DataFrame:
    """Return the inserts, updates and deletes that bring a snapshot taken at `since` up to date.

    Old and new states are computed in a single aggregation. Keys with no net change are omitted.
    """
    state = when(~is_deleted(tombstone), struct(*tracked_cols))
    states = records.groupBy(KEY).agg(
        max_by(state, when(~after(since), recency_sort_key())).alias("old"),
        max_by(state, recency_sort_key()).alias("new"),
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return states.filter(~old.eqNullSafe(new)).select(
        KEY,
        change_type.alias("change_type"),
        *(old[name].alias(f"old_{name}") for name in tracked_cols),
        *(new[name].alias(f"new_{name}") for name in tracked_cols),
    )


def build_version_history(
    records: DataFrame, tracked_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Build an SCD Type 2 history: one row per key and validity interval of its `tracked_cols`."""
    versions = records.select(
        KEY, OFFSET, PARTITION, time_col, struct(*tracked_cols).alias("state")
    )
    window = SplitWindow(
        find_groups(records, [KEY]), [OFFSET, PARTITION], offset_block()
    )
    with_previous = window.running(
        versions, previous=highest(struct(OFFSET, PARTITION, "state")).before()
    )
    changes = with_previous.filter(
        ~col("state").eqNullSafe(col("previous.state"))
    ).drop("previous")
    return window.running(
        changes,
        version_no=total(lit(1)),
        following=lowest(struct(OFFSET, PARTITION, time_col)).after(),
    ).select(
        KEY,
        "version_no",
        "state.*",
        col(OFFSET).alias("from_offset"),
        col(time_col).alias("valid_from"),
        col("following")[OFFSET].alias("to_offset"),
        col("following")[time_col].alias("valid_to"),
        col("following").isNull().alias("is_current"),
    )


def build_version_timeline(
    records: DataFrame, time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return one version per key and timestamp, using the `columns` of the latest record."""
    grouped = records.filter(col(time_col).isNotNull()).groupBy(
        KEY, to_epoch_micros(time_col).alias("_moment")
    )
    return grouped.agg(max_by(struct(*columns), recency_sort_key()).alias("_version"))


def with_version_as_of(df: DataFrame, time_col: str, timeline: DataFrame) -> DataFrame:
    """As-of join each row to the `build_version_timeline` version in effect at its `time_col`."""
    effective_version = highest(
        when(col("_version").isNotNull(), struct("_moment", "_version"))
    )
    probe_df = df.withColumn("_moment", to_epoch_micros(time_col))
    minute = int_div(col("_moment"), MINUTE)
    versions = bloom_prefilter(timeline, df, [KEY])
    joined = aggregate_as_of(
        probe_df, versions, [KEY], "_moment", minute, _in_effect=effective_version
    )
    return joined.select(*df.columns, "_in_effect._version.*")
