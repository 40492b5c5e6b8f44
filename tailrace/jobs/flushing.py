"""Jobs that backfill inbound readings, batched according to each writer's flush settings.

Each job writes the batches, quarantines rows from unknown or misconfigured writers, then reads
the batches back and returns one summary row per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tailrace.jobs.workspace import Workspace
from tailrace.operators.flushes import BatchArchive, FlushTrigger


def flush_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flush each writer's batch as soon as it reaches the writer's `flush_count` rows."""
    workspace = Workspace(spark, data_dir, "flush_by_count")
    return _backfill(workspace, FlushTrigger.COUNT).drop("tick", "reason")


def flush_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flush each writer's batch at its next timer tick, based on arrival time."""
    workspace = Workspace(spark, data_dir, "flush_by_time")
    return _backfill(workspace, FlushTrigger.TIME).drop("batch_no", "reason")


def flush_by_count_or_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flush each writer's batch by row count or by timer, whichever triggers first."""
    workspace = Workspace(spark, data_dir, "flush_by_count_or_time")
    return _backfill(workspace, FlushTrigger.COUNT | FlushTrigger.TIME)


def _backfill(workspace: Workspace, trigger: FlushTrigger) -> DataFrame:
    archive = BatchArchive(workspace.folder)
    archive.backfill(
        workspace.data.rows("inbound_readings"), workspace.data.rows("writers"), trigger
    )
    return archive.summary()
