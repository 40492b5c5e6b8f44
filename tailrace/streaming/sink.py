"""Exactly-once sinks that write a stream to selected columns of a table."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tailrace.errors import require_positive
from tailrace.operators.flushes import DEFAULT_FLUSH_COUNT, DEFAULT_FLUSH_MS
from tailrace.operators.inserts import Receipt, insert
from tailrace.operators.repairs import find_new_payloads
from tailrace.session import cached
from tailrace.sources.bookmark import get_or_store_value
from tailrace.sources.folders import Folder
from tailrace.sources.store import Store
from tailrace.streaming import runs
from tailrace.streaming.digests import PayloadDigests


class Sink:
    """Appends a stream to a table.

    Every `flush_ms`, new rows are written by parallel tasks to files of at most
    `flush_count` rows and published in a single commit. Nothing is written when there are
    no new rows. The commit records the micro-batch number, so a batch that Spark replays
    after a failure is skipped, and tailing readers never see a row twice.
    Each micro-batch is read once and cached, so limit its size at the source, as
    `Dataset.stream` does.

    Args:
        insert_columns: Columns supplied by the stream; all others are stored as null.
        checkpoint: Checkpoint folder unique to this sink. Sinks with different checkpoints can
            append to the same table concurrently.
        order_by: Stream columns that determine offset order within a flush.
        before_publish: Hook called with the batch number after the files are written. It may
            raise to abort the commit.
    """

    def __init__(
        self,
        store: Store,
        table_name: str,
        insert_columns: Sequence[str],
        flush_count: int = DEFAULT_FLUSH_COUNT,
        flush_ms: int = DEFAULT_FLUSH_MS,
        *,
        checkpoint: object,
        order_by: Sequence[str] = (),
        before_publish: Callable[[int], object] = lambda batch_no: None,
    ):
        require_positive(flush_count=flush_count, flush_ms=flush_ms)
        self.table = store.table(table_name)
        self.table.structure.check_insert_columns(insert_columns)
        self.insert_columns = list(insert_columns)
        self.flush_count = flush_count
        self.flush_ms = flush_ms
        self.order_by = list(order_by)
        self.checkpoint = Folder(store.spark, checkpoint)
        self._before_publish = before_publish
        # Batch numbers reset with a new checkpoint, so store the writer ID in the checkpoint.
        self._writer = get_or_store_value(self.checkpoint / "writer", uuid.uuid4().hex)

    def write(self, rows: DataFrame, batch_no: int) -> Receipt:
        """Publish a micro-batch, skipping it if it is already committed."""
        with cached(rows):
            return self._insert(rows, batch_no)

    def start(self, stream: DataFrame) -> StreamingQuery:
        """Write `stream` until the returned query is stopped."""
        self.check_supplied(stream.columns)
        return runs.start(stream, self.write, self.checkpoint, self.flush_ms)

    def drain(self, stream: DataFrame) -> None:
        """Write all available data in `stream`, including the final partial batch, then stop."""
        self.check_supplied(stream.columns)
        runs.drain(stream, self.write, self.checkpoint)

    def check_supplied(self, columns: Sequence[str]) -> None:
        """Raise `ValueError` if any insert or ordering column is missing from `columns`."""
        if missing := sorted({*self.insert_columns, *self.order_by} - set(columns)):
            raise ValueError(f"the stream lacks the columns {missing}")

    def _insert(self, rows: DataFrame, batch_no: int) -> Receipt:
        return insert(
            self.table,
            rows,
            self.insert_columns,
            order_by=self.order_by,
            writer=self._writer,
            batch_no=batch_no,
            rows_per_file=self.flush_count,
            before_publish=partial(self._before_publish, batch_no),
        )


class DistinctSink(Sink):
    """A deduplicating sink that appends only payloads not already in the table.

    The table itself is the deduplication state, so it never expires. Each batch is checked against
    compact payload digests, and stored payloads are read only to confirm a match. The guarantee
    requires this sink to be the table's only writer. `order_by` may contain only insert columns.
    """

    def write(self, rows: DataFrame, batch_no: int) -> Receipt:
        """Publish a micro-batch's new payloads; rows with a null key bypass deduplication."""
        has_key = col(self.table.structure.key_column).isNotNull()
        digests = PayloadDigests(self.table, self.insert_columns, self.checkpoint)
        with cached(rows):
            keyed = rows.filter(has_key)
            new_rows = find_new_payloads(
                keyed, digests.lookalikes(keyed), self.insert_columns
            )
            rows_to_insert = new_rows.unionByName(
                rows.filter(~has_key), allowMissingColumns=True
            )
            with self.checkpoint.holding(rows_to_insert) as materialised:
                return self._insert(materialised, batch_no)
