"""Jobs that manage and monitor the cursors of all registered readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tailrace.jobs.workspace import FIRST_DAY, Workspace
from tailrace.operators.cursors import (
    cursor_verdicts,
    compute_daily_cursors,
    get_start_offsets,
    compute_replay_costs,
    compute_reader_lag,
)
from tailrace.operators.resize import rebuild, translate_cursors
from tailrace.operators.saved_state import (
    serialise_cursors,
    compute_checkpoint_progress,
    get_restart_offsets,
)
from tailrace.sources.dataset import Dataset


def restore_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the restart offsets of every reader.

    Uses the reader's checkpoint, falling back to its cursor and then to the earliest offset.
    Returns one row per reader and partition of a declared table, with the offset and its origin.
    """
    dataset = Dataset(spark, data_dir)
    return get_restart_offsets(
        dataset.rows("readers"),
        dataset.catalog(),
        dataset.rows("reader_checkpoints"),
        dataset.rows("reader_cursors"),
    )


def export_reader_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each reader's restart offsets as a new state list with one entry per partition.

    Use this to compact long-lived state lists or to migrate a reader to another system.
    Partitions whose offset is too long for the format are reported alongside the list.
    """
    workspace = Workspace(spark, data_dir, "export_reader_state")
    return (workspace.folder / "reader_state").save(
        serialise_cursors(restore_cursors(spark, data_dir))
    )


def validate_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate saved cursor entries to find those that would skip records on restart.

    Returns each entry with its validation result: an unknown reader, table or partition; an
    offset that is unset, negative, past the end or already trimmed; or `ok`.
    """
    dataset = Dataset(spark, data_dir)
    return cursor_verdicts(
        dataset.rows("reader_cursors"),
        dataset.rows("readers"),
        dataset.catalog(),
        dataset.positions(),
    )


def reader_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reader's lag per partition, in records and in fetches.

    Offsets are not contiguous, so lag is computed by counting records rather than subtracting
    offsets. Returns one row per reader and partition of a declared table.
    """
    dataset = Dataset(spark, data_dir)
    start_offsets = get_start_offsets(
        dataset.rows("readers"), dataset.catalog(), dataset.rows("reader_cursors")
    )
    return compute_reader_lag(start_offsets, dataset.positions())


def reader_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare consecutive checkpoints to detect readers that have stalled or regressed.

    Returns one row per completed checkpoint after a reader's first, with how far it advanced,
    the number of partitions that regressed, and a status.
    """
    return compute_checkpoint_progress(
        Dataset(spark, data_dir).rows("reader_checkpoints")
    )


def cursor_for_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a cursor for replaying `reading_log` from each day of a four-week period.

    Returns one row per day and partition, with the offset, the number of records replayed from
    it, and how many of those belong to earlier days or have a null timestamp.
    """
    workspace = Workspace(spark, data_dir, "cursor_for_time")
    readings = workspace.data.rows("reading_log")
    cursors = (workspace.folder / "cursors").save(
        compute_daily_cursors(readings, "taken_at", FIRST_DAY, days=28)
    )
    return compute_replay_costs(cursors, readings)


def resize_table_and_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild `reading_log` with 32 partitions and migrate its cursors without skipping records.

    Returns one row per reader and new partition, with the new offset and the number of records
    that will be reprocessed.
    """
    workspace = Workspace(spark, data_dir, "resize_table_and_cursors")
    rebuilt = rebuild(
        workspace.data.table("reading_log"), workspace.store, "reading_log", 32
    )
    readers = workspace.data.rows("readers").filter(col("table_name") == "reading_log")
    start_offsets = get_start_offsets(
        readers, workspace.data.catalog(), workspace.data.rows("reader_cursors")
    )
    return (workspace.folder / "reader_cursors").save(
        translate_cursors(rebuilt, start_offsets)
    )
