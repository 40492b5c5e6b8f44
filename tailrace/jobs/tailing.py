"""Jobs that tail stored tables and return the delivered records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from tailrace.functions.positions import (
    BEGINNING,
    ENVELOPE,
    OFFSET,
    PARTITION,
    Cursor,
    collect_cursor,
    lookup_by_partition,
)
from tailrace.jobs.workspace import STEPS, TAIL_CONSUMERS, Workspace
from tailrace.operators.catalog import generate_partition_codes
from tailrace.operators.saved_state import resolve_cursors
from tailrace.sources.feed import BATCH, Feed
from tailrace.streaming.groups import ReaderGroup, handover_cursor
from tailrace.streaming.reader import Reader
from tailrace.streaming.rollups import DeliveryCounts
from tailrace.streaming.routing import publish_bootstrap_snapshot, deliver_by_key
from tailrace.streaming.runs import drain_to_parquet

BILLED_COLUMNS = ("reading_id", "amount")
FETCHES_PER_BACKLOG = 8


def stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail `reading_log` from the earliest offsets, routing records to consumers by key.

    This gives a new consumer group the table's full history. Returns every record delivered
    to a consumer inbox, exactly as stored.
    """
    return _deliver_readings(Workspace(spark, data_dir, "stream_scan"), cursor=None)


def stream_scan_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail the unread records of `reading_log` from the saved `billing` cursor.

    Records are routed by key, as in `stream_scan`. Returns the delivered records.
    """
    workspace = Workspace(spark, data_dir, "stream_scan_from_offsets")
    return _deliver_readings(workspace, workspace.data.cursor("billing"))


def resume_from_saved_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume `billing` from its last completed checkpoint.

    Falls back to the caller-supplied cursor only if no checkpoint has completed. Returns the
    delivered records with their ID and amount.
    """
    workspace = Workspace(spark, data_dir, "resume_from_saved_state")
    saved_cursors = resolve_cursors(
        workspace.data.rows("reader_checkpoints"), workspace.data.rows("reader_cursors")
    )
    cursor = collect_cursor(saved_cursors.filter(col("reader") == "billing"))
    reader = workspace.reader("reading_log", BILLED_COLUMNS, cursor=cursor)
    feed = Feed(workspace.folder / "delivered", reader.schema)
    reader.drain(feed.write)
    return feed.read()


def independent_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail `reading_log` with two concurrent readers, restarting `billing` while `archive` runs.

    Each reader has its own cursor and checkpoint, so neither affects what the other receives.
    """
    workspace = Workspace(spark, data_dir, "independent_readers")

    def subscribe(name: str, fetches: int) -> tuple[Reader, Feed]:
        start_cursor = workspace.data.cursor(name)
        reader = workspace.reader(
            "reading_log",
            BILLED_COLUMNS,
            name=name,
            cursor=start_cursor,
            fetches=fetches,
        )
        return reader, Feed(workspace.folder / name, reader.schema)

    archive_reader, archive_feed = subscribe("archive", fetches=1)
    with archive_reader.start(archive_feed.write) as archive_query:
        for max_fetches in (1, None):
            billing_reader, billing_feed = subscribe("billing", fetches=STEPS)
            billing_reader.drain(billing_feed.write, max_fetches)
        archive_query.catch_up()
    billing_df = billing_feed.read().select(lit("billing").alias("reader"), "*")
    return billing_df.unionByName(
        archive_feed.read().withColumn("reader", lit("archive"))
    )


def share_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `reading_log` with two instances for one fetch each, then rebalance across three.

    The first group starts at the `archive` cursor, and the second resumes from the first group's
    checkpoints. Returns every delivered record with its run, instance and fetch number.
    """
    workspace = Workspace(spark, data_dir, "share_partitions")
    fetch_size = workspace.fetch_size_for("reading_log", FETCHES_PER_BACKLOG)

    def run_group(
        run_no: int, num_instances: int, cursor: Cursor, max_fetches: int | None
    ) -> list[DataFrame]:
        group = ReaderGroup(
            workspace.data,
            "reading_log",
            fetch_size,
            workspace.checkpoint(f"run-{run_no}"),
            cursor,
            instances=num_instances,
            columns=BILLED_COLUMNS,
        )
        feeds = [
            Feed(workspace.folder / f"delivered-{run_no}-{instance_no}", reader.schema)
            for instance_no, reader in enumerate(group.readers)
        ]
        group.drain([feed.write for feed in feeds], max_fetches)
        return [
            feed.read_numbered().selectExpr(
                f"{run_no} AS run_no",
                f"{instance_no} AS instance_no",
                f"{BATCH} + 1 AS fetch_no",
                *ENVELOPE,
                *BILLED_COLUMNS,
            )
            for instance_no, feed in enumerate(feeds)
        ]

    first_run_dfs = run_group(1, 2, workspace.data.cursor("archive"), max_fetches=1)
    second_run_dfs = run_group(
        2, 3, handover_cursor(workspace.checkpoint("run-1")), max_fetches=None
    )
    return reduce(DataFrame.unionByName, first_run_dfs + second_run_dfs)


def tail_many_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail three tables with different structures into one feed, each from its own cursor.

    A single query reads all three and tracks progress per table. Returns each record's table
    name, key and position, with its ID as `row_id` and its timestamp as `event_at`.
    """
    workspace = Workspace(spark, data_dir, "tail_many_tables")

    def read_events(
        table_name: str, cursor: Cursor | None, id_column: str, time_column: str
    ) -> DataFrame:
        records = workspace.tail(table_name, cursor)
        return records.select(
            lit(table_name).alias("table_name"),
            *ENVELOPE,
            col(id_column).alias("row_id"),
            col(time_column).alias("event_at"),
        )

    streams = [
        read_events(
            "reading_log", workspace.data.cursor("archive"), "reading_id", "taken_at"
        ),
        read_events(
            "device_log", workspace.data.cursor("registry"), "change_id", "changed_at"
        ),
        read_events("device_mirror", None, "change_id", "changed_at"),
    ]
    combined_stream = reduce(DataFrame.unionByName, streams)
    return drain_to_parquet(
        combined_stream, workspace.folder / "feed", workspace.checkpoint()
    )


def offset_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain `reading_log` for `billing` and report its start and end offsets per partition.

    End offsets are read back from the reader's checkpoint. Idle partitions keep their offsets.
    """
    workspace = Workspace(spark, data_dir, "offset_progress")
    start_cursor = workspace.data.cursor("billing")
    reader = workspace.reader("reading_log", columns=(), cursor=start_cursor)
    counts = DeliveryCounts(workspace.folder / "deliveries", reader.schema)
    reader.drain(counts.merge)
    partitions = generate_partition_codes(spark, reader.table.structure.partition_count)
    return partitions.join(counts.read(), PARTITION, "left").select(
        PARTITION,
        lookup_by_partition(start_cursor, BEGINNING).alias("start_offset"),
        lookup_by_partition(reader.cursor(), BEGINNING).alias(OFFSET),
        zeroifnull("delivered").alias("delivered"),
    )


def bootstrap_then_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the active devices as of the `registry` cursor, then tail subsequent changes.

    The snapshot lets a new consumer skip superseded versions. Returns the records of both phases,
    with `phase` set to `snapshot` or `tail`.
    """
    workspace = Workspace(spark, data_dir, "bootstrap_then_tail")
    device_versions = workspace.data.rows("device_log")
    cursor = workspace.data.cursor("registry")
    snapshot = publish_bootstrap_snapshot(
        device_versions, cursor, "retired", workspace.folder / "snapshot"
    )
    stream = workspace.tail("device_log", snapshot.cursor)
    tail_df = drain_to_parquet(
        stream, workspace.folder / "tail", workspace.checkpoint()
    )
    snapshot_df = snapshot.rows.select(lit("snapshot").alias("phase"), "*")
    return snapshot_df.unionByName(tail_df.withColumn("phase", lit("tail")))


def _deliver_readings(workspace: Workspace, cursor: Cursor | None) -> DataFrame:
    inboxes = deliver_by_key(
        workspace.data,
        "reading_log",
        workspace.fetch_size,
        cursor,
        consumers=TAIL_CONSUMERS,
        folder=workspace.folder,
    )
    return inboxes.read().drop("consumer")
