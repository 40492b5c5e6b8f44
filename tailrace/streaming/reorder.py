"""Reorder a tailed table into a new table whose partitions are sorted by event time."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, when
from pyspark.sql.types import StructType

from tailrace.errors import ConflictError
from tailrace.functions.arithmetic import to_epoch_micros
from tailrace.functions.positions import KEY, OFFSET, PARTITION, lookup_by_partition
from tailrace.operators.inserts import insert
from tailrace.plans.offset_index import offset_block
from tailrace.plans.skew import find_groups
from tailrace.plans.windows import SplitWindow, highest
from tailrace.session import run_concurrently
from tailrace.sources.bookmark import get_or_store_value
from tailrace.sources.feed import Feed
from tailrace.sources.folders import Folder
from tailrace.sources.store import Store
from tailrace.sources.structure import Structure
from tailrace.sources.table import Table

ORDERED = "ordered"
LATE = "late"
NO_TIME = "no_time"
# Earlier than any event time, with room to subtract the allowed lateness without overflow.
_MIN_EVENT_TIME = -(2**62)


class ReorderBuffer:
    """A `Reader` consumer that appends records to the `ordered` table, sorted by `time_column`.

    A record is buffered until its partition's watermark (max event time minus `allowed_lateness`)
    passes it. Late records and those with no event time go to the `aside` table with their `route`.
    Both tables preserve the key and partition, and store the original offset in `source_offset`.

    Each fetch is checkpointed together with the buffered records before anything is published, so
    results do not depend on fetch boundaries or restarts, and no buffered record is lost.
    """

    def __init__(
        self,
        store: Store,
        table_name: str,
        source_structure: Structure,
        time_column: str,
        allowed_lateness: timedelta,
        checkpoint: Folder,
    ):
        extra_fields = StructType.fromDDL("source_offset bigint, route string")
        schema = StructType([*source_structure.columns, *extra_fields])
        structure = Structure(schema, KEY, source_structure.partition_count)
        self.ordered = store.declare(table_name, structure)
        self.aside = store.declare(f"{table_name}_aside", structure)
        self._time = time_column
        self._patience = allowed_lateness // timedelta(microseconds=1)
        routed_schema = source_structure.record_schema.add("route", "string").add(
            "_waits", "boolean"
        )
        self._routed = Feed(checkpoint / "routed", routed_schema)
        self._ended = checkpoint / "ended"

    def write(self, records: DataFrame, fetch_no: int) -> None:
        """Process the next fetch and publish the records that no longer need buffering."""
        if self._ended.exists():
            raise ConflictError(
                "the input was declared ended, so its order cannot be kept"
            )
        if not self._routed.has_batch(fetch_no):
            self._routed.write(
                self._route(records, self._waiting(fetch_no - 1)), fetch_no
            )
        ready_df = self._routed.read_batch(fetch_no).filter("NOT _waits")
        is_ordered = col("route") == ORDERED
        run_concurrently(
            records.sparkSession,
            partial(
                self._append,
                self.ordered,
                ready_df.filter(is_ordered),
                "fetches",
                fetch_no,
            ),
            partial(
                self._append,
                self.aside,
                ready_df.filter(~is_ordered),
                "fetches",
                fetch_no,
            ),
        )
        self._routed.discard_before(fetch_no)

    def finish(self) -> None:
        """Flush the remaining buffered records. Call after the reader has delivered all input."""
        last_fetch = get_or_store_value(
            self._ended, max(self._routed.batch_numbers(), default=0)
        )
        self._append(self.ordered, self._waiting(last_fetch), "end", 0)

    def _waiting(self, fetch_no: int) -> DataFrame:
        return self._routed.read_batch(fetch_no).filter("_waits").drop("_waits")

    def _route(self, records: DataFrame, buffered_df: DataFrame) -> DataFrame:
        """Return new and buffered records with their `route`; `_waits` marks those to keep buffered.

        A partition's latest record is always buffered, so the buffer gives its max event time.
        """
        event_time = to_epoch_micros(self._time)
        combined_df = buffered_df.unionByName(records, allowMissingColumns=True).filter(
            event_time.isNotNull()
        )
        buffered_time = when(col("route").isNotNull(), event_time).otherwise(
            _MIN_EVENT_TIME
        )
        max_times = (
            combined_df.groupBy(PARTITION)
            .agg(F.max(buffered_time), F.max(event_time))
            .collect()
        )
        previous_max, current_max = (
            lookup_by_partition({row[0]: row[i] for row in max_times}, _MIN_EVENT_TIME)
            for i in (1, 2)
        )

        window = SplitWindow(
            find_groups(records, [PARTITION]), [OFFSET], offset_block()
        )
        route = (
            when(event_time.isNull(), NO_TIME)
            .when(event_time < greatest(previous_max, "_latest") - self._patience, LATE)
            .otherwise(ORDERED)
        )
        incoming_df = window.running(records, _latest=highest(event_time).before())
        routed_df = (
            incoming_df.withColumn("route", route)
            .drop("_latest")
            .unionByName(buffered_df)
        )
        should_buffer = (col("route") == ORDERED) & (
            event_time >= current_max - self._patience
        )
        return routed_df.withColumn("_waits", should_buffer)

    def _append(
        self, table: Table, records: DataFrame, writer: str, batch_no: int
    ) -> None:
        output_df = records.withColumnRenamed(OFFSET, "source_offset")
        sort_columns = [self._time, "source_offset"]
        insert(
            table,
            output_df,
            order_by=sort_columns,
            writer=writer,
            batch_no=batch_no,
            keep_placement=True,
        )
