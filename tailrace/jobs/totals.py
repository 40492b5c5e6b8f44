"""Jobs that incrementally update result tables while tailing `reading_log`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tailrace.jobs.workspace import STEPS, Workspace
from tailrace.streaming.changes import ValueChanges
from tailrace.streaming.rollups import HourlyTotals, KeyTotals, Sessions
from tailrace.streaming.runs import RESTART_SEQUENCE, drain


def stream_key_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals per key, restarting after the first batch.

    Returns one row per key with its reading count, the count, sum and range of its amounts,
    and its latest timestamp.
    """
    workspace = Workspace(spark, data_dir, "stream_key_totals")
    for run_query in RESTART_SEQUENCE:
        readings = workspace.tail_in_steps("reading_log", KeyTotals.COLUMNS)
        totals = KeyTotals(workspace.folder / "totals", readings.schema)
        run_query(readings, totals.merge, workspace.checkpoint())
    return totals.read()


def stream_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings by hour and metric, updating earlier hours when late data arrives.

    Readings with a null timestamp or metric are quarantined.
    """
    workspace = Workspace(spark, data_dir, "stream_hourly_totals")
    readings = workspace.tail_in_steps("reading_log")
    totals = HourlyTotals(workspace.folder / "totals", readings.schema)
    drain(readings, totals.merge, workspace.checkpoint())
    return totals.read()


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize readings by key, ending a session after more than 30 minutes of inactivity.

    A late reading may merge two sessions. Returns one row per session with its first and last
    timestamps, reading count and total amount.
    """
    workspace = Workspace(spark, data_dir, "stream_sessions")
    readings = workspace.tail_in_steps("reading_log", Sessions.COLUMNS)
    sessions = Sessions(workspace.folder / "sessions", readings.schema, gap_minutes=30)
    drain(readings, sessions.merge, workspace.checkpoint())
    return sessions.read()


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a row whenever a key's status changes, restarting after the first fetch.

    Records are processed in offset order per key and partition, and null statuses are skipped.
    Returns each change with the previous status and its offset.
    """
    workspace = Workspace(spark, data_dir, "stream_status_changes")
    for max_fetches in (1, None):
        reader = workspace.reader("reading_log", ["status"], fetches=STEPS)
        changes = ValueChanges(workspace.folder / "status", reader.schema, "status")
        reader.drain(changes.write, max_fetches)
    return changes.read()
