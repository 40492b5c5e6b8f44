"""Jobs that replicate or export stored tables to other tables and folders."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from tailrace.functions.amounts import amount_total
from tailrace.functions.positions import ENVELOPE, KEY, SOURCE_POSITION, as_source_rows
from tailrace.jobs.workspace import READING_PAYLOAD, Workspace
from tailrace.operators.sampling import in_sample, count_records_per_key
from tailrace.session import run_concurrently
from tailrace.streaming.routing import (
    DailyArchive,
    FanOut,
    Route,
    create_downstream_sink,
    replicate,
)
from tailrace.streaming.runs import RESTART_SEQUENCE, drain, drain_until_failure


def copy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate `reading_log` into 24 partitions, stopping after the first fetch and restarting.

    Keys are unchanged, and per-key ordering within each source partition is preserved.
    Returns the replica's records with their source and target positions.
    """
    workspace = Workspace(spark, data_dir, "copy_table")
    fetch_size = workspace.fetch_size_for("reading_log", fetches=2)
    options = {"checkpoint": workspace.checkpoint(), "fetch_size": fetch_size}
    replicate(
        workspace.data,
        "reading_log",
        workspace.store,
        "replica",
        24,
        **options,
        max_fetches=1,
    )
    replica = replicate(
        workspace.data, "reading_log", workspace.store, "replica", 24, **options
    )
    return replica.read().select(*SOURCE_POSITION, *ENVELOPE, *READING_PAYLOAD)


def rekey_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy `device_log` into a table keyed on `site`, to colocate each site's records for readers.

    Records without a site are quarantined. Returns each copied record's source position, its new
    key and position, and its ids.
    """
    workspace = Workspace(spark, data_dir, "rekey_table")
    options = {"checkpoint": workspace.checkpoint(), "fetch_size": workspace.fetch_size}
    site_table = replicate(
        workspace.data,
        "device_log",
        workspace.store,
        "site_log",
        6,
        **options,
        key_column="site",
    )
    return site_table.read().select(
        *SOURCE_POSITION, *ENVELOPE, "device_id", "change_id"
    )


def fan_out_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out a single `reading_log` stream to three tables: alerts, notes, and other readings.

    To test recovery, the first attempt fails after writing only the first table.
    """
    workspace = Workspace(spark, data_dir, "fan_out_tables")
    output_columns = [*SOURCE_POSITION, KEY, "status", "amount", "note"]

    def read_stream() -> DataFrame:
        return as_source_rows(workspace.tail("reading_log")).select(*output_columns)

    readings_df = read_stream()

    def create_route(name: str, condition: Column, *columns: str) -> Route:
        schema = readings_df.select(*columns).schema
        return Route(
            create_downstream_sink(
                workspace.store, name, schema, 16, workspace.checkpoint()
            ),
            condition,
        )

    is_alert = coalesce(col("status").isin("warn", "fault"), lit(False))
    has_note = col("note").isNotNull()
    routes = {
        "alerts": create_route("alerts", is_alert, "status", "amount"),
        "notes": create_route("notes", has_note, "note"),
        "plain": create_route("plain", ~is_alert & ~has_note, "amount"),
    }
    alerts_only = FanOut([routes["alerts"]])
    drain_until_failure(
        readings_df, alerts_only.write, workspace.checkpoint(), batch_no=0
    )
    drain(read_stream(), FanOut(routes.values()).write, workspace.checkpoint())

    target_dfs = (
        workspace.store.table(name).read().withColumn("target", lit(name))
        for name in routes
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), target_dfs
    )
    return combined_df.select("target", *output_columns)


def export_day_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive `reading_log` partitioned by day, with a mid-stream restart, and summarise each day.

    Batch readers can then select days without scanning the log. Reads the archive back and returns
    each day's record count, distinct key count and total amount.
    """
    workspace = Workspace(spark, data_dir, "export_day_folders")
    for run_stream in RESTART_SEQUENCE:
        readings_df = workspace.tail_in_steps("reading_log")
        archive = DailyArchive(
            workspace.folder / "days", readings_df.schema, "taken_at"
        )
        run_stream(readings_df, archive.write, workspace.checkpoint())
    grouped_by_day = archive.read().groupBy("folder_day")
    return grouped_by_day.agg(
        count("*").alias("records"),
        count_distinct(KEY).alias("key_count"),
        amount_total(),
    )


def sample_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one in ten devices, and copy all their readings and settings into staging tables.

    Returns every key with its record counts in the source and staging tables.
    """
    workspace = Workspace(spark, data_dir, "sample_keys")
    is_sampled = in_sample(one_in=10)
    copy_tasks = (
        partial(workspace.copy_of, name, is_sampled)
        for name in ("reading_log", "device_log")
    )
    readings_table, devices_table = run_concurrently(spark, *copy_tasks)
    tables = {
        "reading_records": workspace.data.rows("reading_log"),
        "device_records": workspace.data.rows("device_log"),
        "copied_records": readings_table.read()
        .select(KEY)
        .unionByName(devices_table.read().select(KEY)),
    }
    return count_records_per_key(tables).select(
        KEY, is_sampled.alias("chosen"), *tables
    )
