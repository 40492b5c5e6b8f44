"""Route tailed records to consumers, replicas, multiple tables or a daily archive."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, to_date
from pyspark.sql.types import StructType

from tailrace.functions.positions import (
    KEY,
    Cursor,
    SavedCursor,
    as_source_rows,
    between,
)
from tailrace.operators.exchange import Inboxes
from tailrace.operators.versions import get_current_rows
from tailrace.session import cached, run_concurrently
from tailrace.sources.dataset import Dataset
from tailrace.sources.feed import BATCH
from tailrace.sources.folders import Folder, empty_dataframe
from tailrace.sources.store import Store
from tailrace.sources.structure import SOURCE_ORDER, Structure, with_source_position
from tailrace.sources.table import Table
from tailrace.streaming.reader import Reader, ReaderRun
from tailrace.streaming.runs import DEFAULT_POLL_MS
from tailrace.streaming.sink import Sink

CURSOR_FILE = "_cursor.json"


def deliver_by_key(
    store: Store | Dataset,
    table_name: str,
    fetch_size: int,
    cursor: SavedCursor | None = None,
    *,
    consumers: int,
    folder: Folder,
    max_fetches: int | None = None,
) -> Inboxes:
    """Tail a table into the `Inboxes` of `consumers` parallel consumers until it is drained.

    The inboxes and checkpoint are stored in `folder`, so the next call delivers only new records,
    whether this call finished, failed or stopped after `max_fetches`.
    """
    reader, inboxes = _create_keyed_reader(
        store, table_name, fetch_size, cursor, consumers, folder
    )
    reader.drain(inboxes.write, max_fetches)
    return inboxes


def follow_by_key(
    store: Store | Dataset,
    table_name: str,
    fetch_size: int,
    cursor: SavedCursor | None = None,
    *,
    consumers: int,
    folder: Folder,
    poll_ms: int = DEFAULT_POLL_MS,
) -> tuple[ReaderRun, Inboxes]:
    """Like `deliver_by_key`, but poll for new records until the returned run is cancelled."""
    reader, inboxes = _create_keyed_reader(
        store, table_name, fetch_size, cursor, consumers, folder
    )
    return reader.start(inboxes.write, poll_ms), inboxes


def _create_keyed_reader(
    store: Store | Dataset,
    table_name: str,
    fetch_size: int,
    cursor: SavedCursor | None,
    consumers: int,
    folder: Folder,
) -> tuple[Reader, Inboxes]:
    reader = Reader(store, table_name, fetch_size, folder / "checkpoint", cursor)
    return reader, Inboxes(folder / "inboxes", reader.schema, consumers)


def create_downstream_sink(
    store: Store,
    table_name: str,
    columns: StructType,
    partition_count: int,
    checkpoint: object,
    key_column: str = KEY,
) -> Sink:
    """Declare a table for rows from `as_source_rows` and return an order-preserving sink for it."""
    structure = Structure(with_source_position(columns), key_column, partition_count)
    store.declare(table_name, structure)
    insert_columns = structure.writable.names
    return Sink(
        store, table_name, insert_columns, checkpoint=checkpoint, order_by=SOURCE_ORDER
    )


def replicate(
    source: Store | Dataset,
    source_name: str,
    target: Store,
    target_name: str,
    partition_count: int,
    *,
    checkpoint: object,
    fetch_size: int,
    key_column: str = KEY,
    max_fetches: int | None = None,
) -> Table:
    """Incrementally sync a replica with its source, declaring the replica on the first call.

    Records keep their keys by default; pass `key_column` to rekey them. Order is preserved among
    records with the same key and source partition. The next call resumes from the
    checkpoint, whether this call finished, failed or stopped after `max_fetches`.
    """
    reader = Reader(source, source_name, fetch_size, checkpoint)
    columns = reader.table.structure.columns
    sink = create_downstream_sink(
        target, target_name, columns, partition_count, checkpoint, key_column
    )
    reader.drain(
        lambda records, fetch_no: sink.write(as_source_rows(records), fetch_no),
        max_fetches,
    )
    return sink.table


class Route(NamedTuple):
    """A sink and the filter condition that selects its rows."""

    sink: Sink
    condition: Column


class FanOut:
    """Writes to multiple sinks in a single pass over a stream.

    Each table tracks its committed batches. After a partial failure, the replayed batch
    is written only to the tables that have not committed it.
    """

    def __init__(self, routes: Iterable[Route]):
        self._routes = list(routes)

    def write(self, rows: DataFrame, batch_no: int) -> None:
        """Publish the matching rows of a micro-batch to each route's sink."""
        with cached(rows):
            writes = (
                partial(sink.write, rows.filter(condition), batch_no)
                for sink, condition in self._routes
            )
            run_concurrently(rows.sparkSession, *writes)


def folder_day(timestamp: Column) -> Column:
    """Return the `DailyArchive` partition value for `timestamp`: its date, or `unknown` if null."""
    return coalesce(to_date(timestamp).cast("string"), lit("unknown"))


class DailyArchive:
    """A plain Parquet table partitioned by the date of a time column, as `folder_day=<day>`.

    Each batch adds a subfolder to the partitions it has records for, so late records land in
    the right partition without a rewrite. Records with a null timestamp go to `unknown`.
    """

    def __init__(self, folder: Folder, schema: StructType, time_column: str):
        self._folder = folder
        self._schema = (
            StructType(list(schema)).add("folder_day", "string").add(BATCH, "long")
        )
        self._time = time_column

    def write(self, records: DataFrame, batch_no: int) -> None:
        """Append a micro-batch, skipping partitions that already contain it."""
        with self._folder.draft() as staging:
            with_day = records.withColumn("folder_day", folder_day(col(self._time)))
            rebalanced = with_day.hint("rebalance", "folder_day")
            rebalanced.write.partitionBy("folder_day").parquet(staging.path)
            for name in staging.names("folder_day="):
                staging.publish_part(name, self._folder / name / f"{BATCH}={batch_no}")

    def read(self) -> DataFrame:
        """Read all records, including the `folder_day` partition column."""
        return self._folder.read(self._schema).drop(BATCH)

    def read_days(self, days: Iterable[str], before_batch_no: int) -> DataFrame:
        """Read `days` from batches below `before_batch_no`, without listing other days' files."""
        partition_names = {f"folder_day={day}" for day in days} & set(
            self._folder.names("folder_day=")
        )
        reader = self._folder.spark.read.schema(self._schema).option(
            "basePath", self._folder.path
        )
        paths = [f"{self._folder}/{name}" for name in partition_names]
        records = (
            reader.parquet(*paths)
            if paths
            else empty_dataframe(self._folder.spark, self._schema)
        )
        return records.filter(col(BATCH) < before_batch_no).drop("folder_day", BATCH)


class BootstrapSnapshot(NamedTuple):
    """Current rows as of `cursor`; tailing from that cursor neither skips nor repeats records."""

    rows: DataFrame
    cursor: Cursor


def publish_bootstrap_snapshot(
    records: DataFrame, cursor: SavedCursor, tombstone: str, folder: Folder
) -> BootstrapSnapshot:
    """Atomically publish the current rows as of `cursor`, and the cursor itself, to `folder`.

    If `folder` already contains a snapshot, return that snapshot with its original cursor.
    """
    if not folder.exists():
        with folder.parent.draft() as staging:
            get_current_rows(
                records.filter(between({}, cursor)), tombstone
            ).write.parquet(staging.path)
            staging.write_json(CURSOR_FILE, list(cursor.items()))
            staging.publish(folder)
    return BootstrapSnapshot(
        folder.read(records.schema), dict(folder.read_json(CURSOR_FILE))
    )
