"""Running a stream: for one batch, until it is drained or stopped, or until a staged failure."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tailrace.errors import StagedFailure, require_positive
from tailrace.operators.scans import Consumer
from tailrace.sources.folders import Folder

DEFAULT_POLL_MS = 200
INFINITE_INTERVAL_MS = 10**14


def start(
    stream: DataFrame,
    consumer: Consumer,
    checkpoint: object,
    every_ms: int | None = None,
) -> StreamingQuery:
    """Feed `stream` to `consumer` every `every_ms`, or without that until it is drained."""
    writer = stream.writeStream.foreachBatch(consumer).option(
        "checkpointLocation", str(checkpoint)
    )
    if every_ms is None:
        return writer.trigger(availableNow=True).start()
    require_positive(every_ms=every_ms)
    return writer.trigger(processingTime=f"{every_ms} milliseconds").start()


@contextmanager
def stopping(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Stop `query` at the end of the block, and raise its failure if the block did not notice."""
    try:
        yield query
        if failure := query.exception():
            raise failure
    finally:
        query.stop()


def stop(query: StreamingQuery) -> None:
    """Stop `query`, and raise its failure if it has one."""
    with stopping(query):
        pass


def drain(stream: DataFrame, consumer: Consumer, checkpoint: object) -> None:
    """Feed `consumer` all that `stream` holds now and the checkpoint has not seen."""
    with stopping(start(stream, consumer, checkpoint)) as query:
        query.awaitTermination()


def run_one_batch(stream: DataFrame, consumer: Consumer, checkpoint: object) -> None:
    """Feed `consumer` the next micro-batch, if there is one, and stop once it is recorded.

    Spark's `once` trigger would ignore the source's limit on the batch size. A timed trigger
    honours it and fires at once, so this uses one that never gets to fire again.
    """
    with stopping(start(stream, consumer, checkpoint, INFINITE_INTERVAL_MS)) as query:
        while not query.awaitTermination(0.02):
            if (
                query.lastProgress
                or query.status["message"] == "Waiting for next trigger"
            ):
                return


# Two runs that together drain a stream. Build stream and consumer anew for each, as a restart does.
RESTART_SEQUENCE = (run_one_batch, drain)


def drain_to_parquet(
    stream: DataFrame, folder: Folder, checkpoint: object
) -> DataFrame:
    """Drain `stream` into Spark's own exactly-once Parquet sink, and return that table."""
    writer = stream.writeStream.format("parquet").option(
        "checkpointLocation", str(checkpoint)
    )
    with stopping(writer.trigger(availableNow=True).start(folder.path)) as query:
        query.awaitTermination()
    return folder.read(stream.schema)


def drain_until_failure(
    stream: DataFrame, consumer: Consumer, checkpoint: object, batch_no: int
) -> None:
    """A recovery drill: like `drain`, but crash when `batch_no` is consumed and not yet recorded.

    The consumer may crash earlier, by raising `StagedFailure` itself.
    """

    def failing(rows: DataFrame, number: int) -> None:
        consumer(rows, number)
        crash_at(batch_no, number)

    try:
        drain(stream, failing, checkpoint)
    except StreamingQueryException as error:
        if StagedFailure.__name__ not in str(error):
            raise


def crash_at(batch_no: int, number: int) -> None:
    """Stage a failure if batch `number` is `batch_no` or later."""
    if number >= batch_no:
        raise StagedFailure(f"recovery drill at batch {number}")
