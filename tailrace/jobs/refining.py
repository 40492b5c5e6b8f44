"""Jobs that incrementally maintain derived tables and handle late-arriving rows."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, max_by, when

from tailrace.functions.positions import KEY, OFFSET, PARTITION, recency_sort_key
from tailrace.jobs.workspace import STEPS, Workspace, build_arrival_structure
from tailrace.sources.table import REFUSAL
from tailrace.streaming.reader import Reader
from tailrace.streaming.reorder import ReorderBuffer
from tailrace.streaming.runs import RESTART_SEQUENCE, drain
from tailrace.streaming.sink import Sink
from tailrace.streaming.views import CurrentReadings, DailySiteReport, SiteView


def refine_in_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process inbound readings in three stages: raw table, current versions, daily site report.

    Each stage is a stream with its own checkpoint, and the last two are restarted mid-run.
    A reading that arrives again replaces its earlier version in the report, however late it is.
    Rows with a null device ID, reading ID or timestamp are quarantined. Returns the current
    reading count, distinct device count and total amount per day and site.
    """
    workspace = Workspace(spark, data_dir, "refine_in_stages")
    raw_table = workspace.store.declare("raw", build_arrival_structure())
    required_columns = ("device_id", "reading_id", "taken_at")
    rejection_reason = coalesce(
        *(when(col(name).isNull(), f"null_{name}") for name in required_columns)
    )
    sink = Sink(
        workspace.store,
        "raw",
        raw_table.structure.columns.names,
        checkpoint=workspace.checkpoint("raw"),
    )
    sink.drain(
        workspace.data.stream("inbound_readings").withColumn(REFUSAL, rejection_reason)
    )

    versions_by_device = workspace.data.rows("device_log").groupBy("device_id")
    device_sites = (workspace.folder / "sites").save(
        versions_by_device.agg(max_by("site", recency_sort_key()).alias("site"))
    )
    fetch_size = min(
        max(1, math.ceil(raw_table.snapshot().backlog({}) / STEPS)),
        workspace.fetch_size,
    )
    for max_fetches in (1, 1, None):
        checkpoint = workspace.checkpoint("current")
        columns = CurrentReadings.COLUMNS
        reader = Reader(workspace.store, "raw", fetch_size, checkpoint, columns=columns)
        current_readings = CurrentReadings(workspace.folder / "current", reader.schema)
        reader.drain(current_readings.write, max_fetches)
        changes = current_readings.changes.read_stream()
        report = DailySiteReport(
            workspace.folder / "report", changes.schema, device_sites
        )
        drain(changes, report.write, workspace.checkpoint("report"))
    return report.read().select("on_day", "site", "readings", "devices", "amount_total")


def maintain_site_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the device count, reading count and total amount per site from both logs.

    All of a device's readings are attributed to its current site and are excluded while the
    device is retired. The job restarts after its first batch. Returns the materialized view.
    """
    workspace = Workspace(spark, data_dir, "maintain_site_view")
    for run_query in RESTART_SEQUENCE:
        device_versions = workspace.tail_in_steps(
            "device_log", [KEY, PARTITION, OFFSET, "site", "retired"]
        )
        combined_stream = SiteView.interleave(
            device_versions, workspace.tail_in_steps("reading_log", [KEY, "amount"])
        )
        view = SiteView(workspace.folder / "view", combined_stream.schema)
        run_query(combined_stream, view.write, workspace.checkpoint())
    return view.read()


def reorder_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy `reading_log` into a table ordered by event time, with one hour of allowed lateness.

    Readings that exceed it or have a null timestamp go to a side table. The job restarts after
    its first fetch. Returns each reading's source position, route and new offset, if any.
    """
    workspace = Workspace(spark, data_dir, "reorder_by_time")
    for max_fetches in (1, None):
        reader = workspace.reader("reading_log", fetches=STEPS)
        source_structure = reader.table.structure
        allowed_lateness = timedelta(hours=1)
        buffer = ReorderBuffer(
            workspace.store,
            "timely",
            source_structure,
            "taken_at",
            allowed_lateness,
            reader.checkpoint,
        )
        reader.drain(buffer.write, max_fetches)
    buffer.finish()
    side_output_df = buffer.aside.read().drop(OFFSET)
    combined_df = buffer.ordered.read().unionByName(
        side_output_df, allowMissingColumns=True
    )
    return combined_df.select(
        PARTITION, "source_offset", KEY, "taken_at", "route", OFFSET
    )
