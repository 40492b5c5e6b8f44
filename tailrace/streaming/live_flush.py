"""Flush a live stream in per-writer batches using Spark's processing-time trigger.

Spark triggers are time-based only, so every trigger that finds new rows splits each writer's rows
into full batches and one partial batch, and publishes them all. No row waits longer than one
trigger interval, whether or not more input follows, and an idle stream runs no jobs.
"""

from __future__ import annotations

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.types import StructType

from tailrace.errors import require_positive
from tailrace.functions.arithmetic import int_div
from tailrace.operators.flushes import DEFAULT_FLUSH_COUNT, DEFAULT_FLUSH_MS
from tailrace.plans.numbering import ROW_NUMBER, with_row_number
from tailrace.plans.skew import find_groups, salted_join
from tailrace.session import cached
from tailrace.streaming import runs
from tailrace.streaming.sink import Sink

# Passed to the sink with every row, and stored if listed in its insert columns: the micro-batch
# that flushed the row, the writer's batch within it, and the flush reason ("count" or "time").
FLUSH_COLUMNS = "flush_no bigint, flush_batch bigint, flush_reason string"


class LiveFlush:
    """Writes `stream` to `sink` every `flush_ms`, in batches of at most `flush_count` per writer.

    After a failure, Spark replays the uncommitted micro-batch and the sink stores it exactly once.
    When used as a context manager, it is closed on exit.

    Args:
        writer_column: A non-null integer column that identifies the writer.
    """

    def __init__(
        self,
        sink: Sink,
        stream: DataFrame,
        writer_column: str,
        flush_count: int = DEFAULT_FLUSH_COUNT,
        flush_ms: int = DEFAULT_FLUSH_MS,
    ):
        require_positive(flush_count=flush_count, flush_ms=flush_ms)
        sink.check_supplied([*stream.columns, *StructType.fromDDL(FLUSH_COLUMNS).names])
        self._sink, self._stream = sink, stream
        self._flush_count = flush_count
        self._writer = writer_column
        self.query = runs.start(stream, self._flush, sink.checkpoint, flush_ms)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.close()

    def wait_until_flushed(self) -> None:
        """Block until all available rows are published. Raises if the stream has failed."""
        self.query.processAllAvailable()

    def close(self) -> None:
        """Stop the query and publish any pending rows without waiting for the next trigger."""
        runs.stop(self.query)
        runs.drain(self._stream, self._flush, self._sink.checkpoint)

    def _flush(self, df: DataFrame, flush_no: int) -> None:
        with cached(df), self._sink.checkpoint.draft() as spill_folder:
            batch_size = self._flush_count
            writer_groups = find_groups(df, [self._writer])
            numbered_df = with_row_number(
                df, writer_groups, self._sink.order_by, spill_folder
            )
            full_batch_counts = df.groupBy(self._writer).agg(
                int_div(count("*"), batch_size).alias("_full")
            )
            batch_index = int_div(col(ROW_NUMBER), batch_size)
            labelled_df = salted_join(
                numbered_df, full_batch_counts, writer_groups
            ).select(
                *df.columns,
                lit(flush_no).cast("long").alias("flush_no"),
                batch_index.alias("flush_batch"),
                when(batch_index < col("_full"), "count")
                .otherwise("time")
                .alias("flush_reason"),
            )
            self._sink.write(labelled_df, flush_no)
