"""Jobs that write streams into keyed tables. Rows without a key are quarantined."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, map_entries, pmod, sort_array

from tailrace.functions.positions import ENVELOPE, KEY, POSITION
from tailrace.jobs.workspace import READING_PAYLOAD, Workspace, build_arrival_structure
from tailrace.session import run_concurrently
from tailrace.sources.feed import Feed
from tailrace.streaming.reader import tail
from tailrace.streaming.rollups import KeyTotals
from tailrace.streaming.runs import (
    DEFAULT_POLL_MS,
    RESTART_SEQUENCE,
    crash_at,
    drain,
    drain_to_parquet,
    drain_until_failure,
    start,
    stopping,
)
from tailrace.streaming.sink import DistinctSink, Sink


def stream_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream inbound reading payloads into a new table with the default flush settings.

    The sink is append-only, so duplicate and late rows are also stored. Returns the table.
    """
    workspace = Workspace(spark, data_dir, "stream_sink")
    table = workspace.store.declare(
        "readings", build_arrival_structure(*READING_PAYLOAD)
    )
    sink = Sink(
        workspace.store, "readings", READING_PAYLOAD, checkpoint=workspace.checkpoint()
    )
    sink.drain(workspace.data.stream("inbound_readings"))
    return table.read()


def sink_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject sink failures before and after publishing a flush, while a reader tails the table.

    The first failure leaves the files of a flush written but unpublished.
    Returns the number of copies of each arrival in the final table and delivered to the reader.
    Both counts must equal its row count in the input.
    """
    workspace = Workspace(spark, data_dir, "sink_recovery")
    table = workspace.store.declare("arrivals", build_arrival_structure())
    id_columns = ["arrival_id", "device_id"]
    columns = table.structure.columns.names
    reader_feed = Feed(
        workspace.folder / "tailed", build_arrival_structure(*id_columns).columns
    )

    def create_sink(**hooks: Callable[[int], None]) -> Sink:
        return Sink(
            workspace.store,
            "arrivals",
            columns,
            checkpoint=workspace.checkpoint(),
            **hooks,
        )

    def drain_reader() -> None:
        stream = tail(
            workspace.store, "arrivals", checkpoint=workspace.checkpoint("reader")
        )
        drain(
            stream.select(*id_columns),
            reader_feed.write,
            workspace.checkpoint("reader"),
        )

    for hooks in ({"before_publish": partial(crash_at, 1)}, {}):
        sink = create_sink(**hooks)
        drain_until_failure(
            workspace.arrivals_in_steps(), sink.write, sink.checkpoint, batch_no=1
        )
        drain_reader()
    create_sink().drain(workspace.arrivals_in_steps())
    drain_reader()

    stored_df = table.read().select(*id_columns, lit(True).alias("is_stored"))
    combined_df = stored_df.unionByName(
        reader_feed.read().withColumn("is_stored", lit(False))
    )
    return combined_df.groupBy(*id_columns).agg(
        count_if("is_stored").alias("stored_copies"),
        count_if(~col("is_stored")).alias("tailed_copies"),
    )


def concurrent_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two concurrent sinks on one table: sink 0 for even writer IDs, sink 1 for odd ones.

    Each sink has its own checkpoint and flushes several times. Record positions remain unique.
    Returns each record's sink number, arrival ID, amount, key and position.
    """
    workspace = Workspace(spark, data_dir, "concurrent_sinks")
    structure = build_arrival_structure()
    structure = replace(structure, columns=structure.columns.add("sink_no", "integer"))
    table = workspace.store.declare("arrivals", structure)
    arrivals = workspace.arrivals_in_steps().withColumn(
        "sink_no", pmod("writer_id", lit(2))
    )

    def run_sink(sink_no: int) -> None:
        checkpoint = workspace.checkpoint(f"sink-{sink_no}")
        sink = Sink(
            workspace.store, "arrivals", arrivals.columns, checkpoint=checkpoint
        )
        sink.drain(arrivals.filter(col("sink_no") == sink_no))

    run_concurrently(spark, partial(run_sink, 0), partial(run_sink, 1))
    return table.read().select("sink_no", "arrival_id", "amount", *ENVELOPE)


def tail_while_writing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-key totals over an initially empty table while a sink writes to it.

    This chains two jobs through a table: the reader starts first, sees only published flushes
    and receives each row exactly once. Returns the record count, total amount and latest
    timestamp per key.
    """
    workspace = Workspace(spark, data_dir, "tail_while_writing")
    workspace.store.declare("readings", build_arrival_structure(*READING_PAYLOAD))
    sink = Sink(
        workspace.store,
        "readings",
        READING_PAYLOAD,
        checkpoint=workspace.checkpoint("sink"),
    )
    readings = tail(
        workspace.store, "readings", checkpoint=workspace.checkpoint("reader")
    )
    readings = readings.select(*KeyTotals.COLUMNS)
    totals = KeyTotals(workspace.folder / "totals", readings.schema)
    query = start(
        readings, totals.merge, workspace.checkpoint("reader"), DEFAULT_POLL_MS
    )
    with stopping(query):
        sink.drain(workspace.arrivals_in_steps())
        query.processAllAvailable()
    return totals.read().select(KEY, "records", "amount_total", "last_taken_at")


def typed_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream rows of every payload type into `typed_log` and read them back unchanged.

    The map column is returned as an array of entries sorted by key, so results can be compared.
    """
    workspace = Workspace(spark, data_dir, "typed_round_trip")
    structure = workspace.data.table("typed_log").structure
    workspace.store.declare("typed_log", structure)
    sink = Sink(
        workspace.store,
        "typed_log",
        structure.columns.names,
        checkpoint=workspace.checkpoint("sink"),
    )
    sink.drain(workspace.data.stream("typed_rows", schema=structure.columns))

    stream = tail(
        workspace.store, "typed_log", checkpoint=workspace.checkpoint("reader")
    )
    delivered_df = drain_to_parquet(
        stream, workspace.folder / "delivered", workspace.checkpoint("reader")
    )
    sorted_entries = sort_array(map_entries("attrs"))
    return delivered_df.drop(*POSITION, structure.key_column).withColumn(
        "attrs", sorted_entries
    )


def dedupe_before_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream inbound readings into a copy of `reading_log`, deduplicating by payload.

    The stream restarts after its first flush. Returns the inserted payloads.
    """
    workspace = Workspace(spark, data_dir, "dedupe_before_insert")
    table = workspace.copy_of("reading_log")
    initial_end_offsets = table.snapshot().end
    for run_query in RESTART_SEQUENCE:
        sink = DistinctSink(
            workspace.store,
            "reading_log",
            READING_PAYLOAD,
            checkpoint=workspace.checkpoint(),
        )
        run_query(workspace.arrivals_in_steps(), sink.write, sink.checkpoint)
    return table.read(initial_end_offsets).select(*READING_PAYLOAD)
