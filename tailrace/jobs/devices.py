"""Jobs for `device_log`, where each record is a full snapshot of a device's settings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tailrace.functions.positions import ENVELOPE, KEY, SOURCE_POSITION, as_source_rows
from tailrace.jobs.workspace import Workspace
from tailrace.operators.versions import (
    compute_net_changes,
    build_version_history,
    build_version_timeline,
    with_version_as_of,
)
from tailrace.sources.dataset import Dataset
from tailrace.streaming.follow_ups import FollowUpJoin
from tailrace.streaming.rollups import CurrentRows
from tailrace.streaming.routing import create_downstream_sink
from tailrace.streaming.runs import RESTART_SEQUENCE, drain

SETTING_COLUMNS = ("site", "firmware")


def upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log into a table of active devices, with a mid-stream restart.

    A device's latest record replaces its row, or deletes it if marked retired. Returns the
    final table.
    """
    workspace = Workspace(spark, data_dir, "upsert_latest")
    for run_stream in RESTART_SEQUENCE:
        versions_df = workspace.tail_in_steps("device_log")
        devices = CurrentRows(
            workspace.folder / "devices", versions_df.schema, tombstone="retired"
        )
        run_stream(versions_df, devices.merge, workspace.checkpoint())
    return devices.read()


def key_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 device history: one row per settings change, with its validity range.

    Duplicates and no-op updates extend the open version. Returns the history table, in which
    each device's latest version is marked current.
    """
    workspace = Workspace(spark, data_dir, "key_history")
    history_df = build_version_history(
        workspace.data.rows("device_log"), (*SETTING_COLUMNS, "retired"), "changed_at"
    )
    return (workspace.folder / "history").save(history_df)


def changes_since_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net inserts, updates and deletes needed to bring `registry` back in sync.

    Returns one row per device with a net change since that cursor, with its old and new
    site and firmware. A retired device is treated as absent.
    """
    dataset = Dataset(spark, data_dir)
    versions_df = dataset.table("device_log").read()
    return compute_net_changes(
        versions_df, dataset.cursor("registry"), SETTING_COLUMNS, "retired"
    )


def stream_enrich_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings and enrich each with its device's settings as of the event time.

    Returns the enriched table. The settings are null if a reading has no timestamp or predates
    every version.
    """
    workspace = Workspace(spark, data_dir, "stream_enrich_as_of")
    version_columns = ("change_id", *SETTING_COLUMNS, "retired")
    versions_df = workspace.data.rows("device_log")
    timeline_df = (workspace.folder / "timeline").save(
        build_version_timeline(versions_df, "changed_at", version_columns)
    )
    stream_df = workspace.tail("reading_log")
    readings_df = as_source_rows(stream_df).select(*SOURCE_POSITION, KEY, "taken_at")
    schema = StructType(
        [readings_df.schema["taken_at"], *versions_df.select(*version_columns).schema]
    )
    sink = create_downstream_sink(
        workspace.store, "enriched", schema, 16, workspace.checkpoint()
    )

    def enrich_batch(batch_df: DataFrame, batch_no: int) -> None:
        sink.write(with_version_as_of(batch_df, "taken_at", timeline_df), batch_no)

    drain(readings_df, enrich_batch, workspace.checkpoint())
    return sink.table.read().select(*SOURCE_POSITION, KEY, *schema.names)


def stream_join_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both log streams to count the faults in the six hours after each settings change.

    This shows which changes made devices fail. Returns one row per `device_log` record, with
    the fault count and the time of the first fault.
    """
    workspace = Workspace(spark, data_dir, "stream_join_tables")
    changes_df = workspace.tail_in_steps("device_log", [*ENVELOPE, "changed_at"])
    readings_df = workspace.tail_in_steps(
        "reading_log", [*ENVELOPE, "taken_at", "status"]
    )
    faults_df = readings_df.filter(col("status") == "fault")
    join = FollowUpJoin(workspace.folder / "faults", within=timedelta(hours=6))
    drain(
        join.interleave(changes_df, "changed_at", faults_df, "taken_at"),
        join.write,
        workspace.checkpoint(),
    )
    return join.read().toDF(*ENVELOPE, "changed_at", "faults", "first_fault_at")
