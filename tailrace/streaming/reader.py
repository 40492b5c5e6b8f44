"""Tail a table, either as a streaming DataFrame or in bounded fetches delivered to a consumer."""

from __future__ import annotations

import threading
from collections.abc import Collection, Sequence
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tailrace.errors import require_positive
from tailrace.functions.positions import ENVELOPE, Cursor, SavedCursor, normalize_cursor
from tailrace.operators import exchange
from tailrace.operators.scans import (
    PAGES_PER_PLAN,
    Consumer,
    deliver_pages,
    finish_pending_fetch,
)
from tailrace.sources.bookmark import Bookmark, get_or_store_value
from tailrace.sources.dataset import Dataset
from tailrace.sources.folders import Folder
from tailrace.sources.store import Store
from tailrace.sources.table import Table
from tailrace.streaming import runs
from tailrace.streaming.fetches import ExportedTableFetcher, StoredTableFetcher


def tail(
    store: Store | Dataset,
    table_name: str,
    cursor: SavedCursor | None = None,
    *,
    checkpoint: object = None,
    partitions: Collection[int] | None = None,
    by_key: bool = False,
) -> DataFrame:
    """Return existing and future records after `cursor` as a streaming DataFrame.

    Each micro-batch contains whole inserts, every poll lists the table's files, and the stream
    fails if table maintenance deletes unread files. A `Reader` has none of these limitations.

    Args:
        checkpoint: The checkpoint location of the query that will run the stream. The start
            position is saved there and overrides `cursor` after a restart.
        partitions: The partitions to read. Defaults to all, including those added later.
        by_key: Repartition by key, for code that processes all of a key's records in one
            task. Aggregations do not need this, and `deliver_by_key` handles hot keys better.
    """
    table = store.table(table_name)
    snapshot = table.snapshot()
    commit_no = snapshot.number
    start_offsets = list(
        normalize_cursor(cursor, snapshot.structure.partition_count).items()
    )
    if checkpoint is not None:
        start_folder = Folder(store.spark, checkpoint) / f"start-{table_name}"
        commit_no, start_offsets = get_or_store_value(
            start_folder, [commit_no, start_offsets]
        )
    records = table.read_stream(commit_no, dict(start_offsets), partitions)
    return exchange.by_key(records) if by_key else records


class Reader:
    """Tails a table and delivers its records to a consumer in bounded fetches.

    A fetch contains the next `fetch_size` records of every partition, so each partition's records
    arrive in offset order across fetches. Progress is checkpointed as a cursor after each
    delivery. The cursor does not depend on files, so it survives compaction and new partitions.

    Args:
        checkpoint: A folder dedicated to this reader. Progress saved there overrides `cursor`.
        cursor: The start position for the first run. Defaults to the beginning of the table.
        partitions: The partitions to read. Defaults to all, including those added later.
        columns: The payload columns to read. Defaults to all.
        by_key: Repartition each fetch by key, preserving stored order. The fetch size limits
            how many records a hot key's task receives at a time.
    """

    BOOKMARK = "bookmark"

    def __init__(
        self,
        store: Store | Dataset,
        table_name: str,
        fetch_size: int,
        checkpoint: object,
        cursor: SavedCursor | None = None,
        *,
        partitions: Collection[int] | None = None,
        columns: Sequence[str] | None = None,
        by_key: bool = False,
    ):
        require_positive(fetch_size=fetch_size)
        self.table = store.table(table_name)
        self.fetch_size = fetch_size
        self.checkpoint = Folder(store.spark, checkpoint)
        self.partitions = None if partitions is None else sorted(set(partitions))
        self.by_key = by_key
        structure = self.table.structure
        column_names = structure.columns.names if columns is None else columns
        if unknown := [
            name for name in column_names if name not in structure.columns.names
        ]:
            raise ValueError(f"{table_name!r} has no columns {unknown}")
        self.schema = StructType(
            [structure.record_schema[name] for name in (*ENVELOPE, *column_names)]
        )
        self._first_cursor = self._own_entries(cursor)

    def bookmark(self) -> Bookmark:
        """Return the bookmark that stores this reader's progress."""
        return Bookmark(self.checkpoint / self.BOOKMARK, self._first_cursor)

    def cursor(self) -> Cursor:
        """Return the last delivered offset of each assigned partition, as a cursor to read from."""
        return self._own_entries(self.bookmark().progress.cursor)

    def drain(self, consumer: Consumer, max_fetches: int | None = None) -> None:
        """Deliver all currently available records, or at most `max_fetches` fetches, then stop."""
        if max_fetches is not None:
            require_positive(max_fetches=max_fetches)
        with ReaderRun(self, consumer, None, max_fetches) as run:
            run.query.awaitTermination()

    def start(
        self, consumer: Consumer, poll_ms: int = runs.DEFAULT_POLL_MS
    ) -> ReaderRun:
        """Deliver records until cancelled. An idle poll lists one folder and runs no Spark job."""
        require_positive(poll_ms=poll_ms)
        return ReaderRun(self, consumer, poll_ms, None)

    def _own_entries(self, cursor: SavedCursor | None) -> Cursor:
        offsets = normalize_cursor(cursor, self.table.structure.partition_count)
        assigned_partitions = offsets if self.partitions is None else self.partitions
        return {pid: offsets[pid] for pid in assigned_partitions if pid in offsets}


class ReaderRun:
    """A single run of a `Reader`. When used as a context manager, it is cancelled on exit.

    A streaming query signals new data, and the bookmark tracks what is unread. Records are loaded
    with batch reads, because only those push position filters down to the files.
    """

    def __init__(
        self,
        reader: Reader,
        consumer: Consumer,
        poll_ms: int | None,
        max_fetches: int | None,
    ):
        self._reader = reader
        self._consumer = consumer
        self._fetches_left = float("inf") if max_fetches is None else max_fetches
        self._cancelled = False
        self._delivering = threading.Lock()
        self._bookmark = reader.bookmark()
        fetcher_args = (reader.table, reader.fetch_size, reader.partitions)
        if isinstance(reader.table, Table):
            self._fetches = StoredTableFetcher(*fetcher_args)
        else:
            self._fetches = ExportedTableFetcher(
                *fetcher_args, reader.schema, reader.checkpoint
            )
        # Start with an empty file source log so the first micro-batch triggers immediately.
        self._files_seen = reader.checkpoint.draft()
        self.query = runs.start(
            reader.table.news(), self._catch_up, self._files_seen, poll_ms
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.cancel()

    def catch_up(self) -> None:
        """Block until all records published so far are delivered. Raises if the run has failed."""
        self.query.processAllAvailable()

    def cancel(self) -> None:
        """Stop once the in-flight fetch is delivered and checkpointed. Raises if the run failed."""
        self._cancelled = True
        # Acquiring the lock blocks until the in-flight fetch completes.
        with self._files_seen, runs.stopping(self.query), self._delivering:
            pass

    def _catch_up(self, *_: object) -> None:
        fetcher, bookmark = self._fetches, self._bookmark
        with self._delivering:
            finish_pending_fetch(fetcher.read, bookmark, self._deliver)
            while self._keep_going():
                end_cursors = fetcher.plan(bookmark.progress.cursor)
                if deliver_pages(
                    fetcher.read, end_cursors, bookmark, self._deliver, self._keep_going
                ):
                    fetcher.release()
                if len(end_cursors) < PAGES_PER_PLAN:
                    return

    def _deliver(self, records: DataFrame, fetch_no: int) -> None:
        records = records.select(*self._reader.schema.names)
        self._consumer(
            exchange.by_key(records) if self._reader.by_key else records, fetch_no
        )
        self._fetches_left -= 1

    def _keep_going(self) -> bool:
        return self._fetches_left > 0 and not self._cancelled
