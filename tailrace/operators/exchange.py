"""Key-based routing of records to consumers, and load balancing across consumers."""

from __future__ import annotations

import heapq
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    element_at,
    expr,
    row_number,
    struct,
)
from pyspark.sql.types import StructType

from tailrace.errors import require_positive
from tailrace.functions.keys import key_bucket
from tailrace.functions.positions import KEY, OFFSET, PARTITION, POSITION
from tailrace.plans.numbering import sort_into_runs
from tailrace.plans.offset_index import offset_block
from tailrace.plans.skew import broadcast_if_small, find_groups
from tailrace.plans.windows import SplitWindow, highest, total
from tailrace.sources.feed import BATCH, Feed
from tailrace.sources.folders import StagingFolder, Folder

# A key is heavy if its load exceeds the mean consumer load divided by this value, so there are at
# most this many heavy keys per consumer. Final loads are within twice that threshold of optimal.
SHARES_PER_CONSUMER = 100


def by_key(records: DataFrame, tasks: int | None = None) -> DataFrame:
    """Repartition a batch or streaming DataFrame so that equal keys go to the same task.

    Batch output is sorted by key and position within each partition; Spark cannot sort a stream.
    A downstream aggregation or window by key needs no second shuffle. Hot keys cannot be split
    here, so limit the input size, as a `Reader` does, or use `Inboxes`.
    """
    partitioned = (
        records.repartition(KEY) if tasks is None else records.repartition(tasks, KEY)
    )
    sort_columns = [name for name in (KEY, *POSITION) if name in records.columns]
    return (
        partitioned
        if records.isStreaming
        else partitioned.sortWithinPartitions(*sort_columns)
    )


class Inboxes(Feed):
    """A feed that partitions each batch by key into one folder per consumer.

    Equal keys always go to the same consumer, identified by the `consumer` column; filtering on
    it prunes the other consumers' folders. Since a consumer maps to a folder rather than a task,
    Spark can write a hot key's records from as many tasks as needed.

    A consumer that reads batches in numeric order and their files in name order receives the
    records of each partition, and therefore of each key in it, in offset order.
    """

    def __init__(self, folder: Folder, schema: StructType, consumers: int):
        require_positive(consumers=consumers)
        super().__init__(folder, schema)
        self._schema.add("consumer", "integer")
        self._consumers = consumers

    def read_as_received(self) -> DataFrame:
        """Read all records, adding `delivery_no`, a 0-based sequence number per consumer."""
        records = self.read_numbered()
        file_keys = ["consumer", BATCH, "_file"]
        indexed = records.withColumns(
            {"_file": col("_metadata.file_name"), "_row": col("_metadata.row_index")}
        )
        row_count = F.count("*")
        window = Window.partitionBy("consumer").orderBy(BATCH, "_file")
        file_offsets = indexed.groupBy(*file_keys).agg(
            (F.sum(row_count).over(window) - row_count).alias("_earlier")
        )
        delivery_no = (col("_earlier") + col("_row")).alias("delivery_no")
        return indexed.join(broadcast_if_small(file_offsets), file_keys).select(
            *records.columns, delivery_no
        )

    def _store(self, df: DataFrame, staging: StagingFolder) -> None:
        """Write one sorted file per consumer, or one file per sorted run for a skewed consumer."""
        routed = df.withColumn("consumer", key_bucket(self._consumers, "consumer"))
        sort_columns = [name for name in (OFFSET, PARTITION) if name in df.columns]
        sorted_df = sort_into_runs(
            routed, find_groups(routed, ["consumer"]), sort_columns
        )
        sorted_df.write.partitionBy("consumer").parquet(staging.path)


def with_previous_offset(received: DataFrame) -> DataFrame:
    """Add the offset of the previously delivered record with the same key and partition."""
    groups = find_groups(received, [KEY, PARTITION])
    window = SplitWindow(groups, ["delivery_no"], offset_block("delivery_no"))
    lagged = window.running(
        received, _last=highest(struct("delivery_no", OFFSET)).before()
    )
    return lagged.select(
        *received.columns, col("_last")[OFFSET].alias("previous_offset")
    )


def summarise_deliveries(delivered: DataFrame) -> DataFrame:
    """Count the delivered records and distinct source partitions per consumer and key."""
    return delivered.groupBy(KEY, "consumer").agg(
        F.count("*").alias("records"),
        count_distinct(PARTITION).alias("source_partitions"),
    )


def assign_balanced_consumers(key_loads: DataFrame, consumers: int) -> DataFrame:
    """Assign a `consumer` to each (`record_key`, `records`) row so that the loads are balanced.

    The few heavy keys are assigned greedily, largest first, to the least-loaded consumer. The many
    light keys are then assigned in a deterministic order until all consumers reach the same target
    load. That needs only a running total, so the full key list is never collected on one node.
    """
    require_positive(consumers=consumers)
    total_records = key_loads.agg(F.sum("records")).first()[0] or 0
    is_heavy = col("records") > total_records // (consumers * SHARES_PER_CONSUMER)
    heavy_sizes = sorted(
        (row.records for row in key_loads.filter(is_heavy).collect()), reverse=True
    )
    assignments, loads = _assign_largest_first(heavy_sizes, consumers)

    classified = key_loads.withColumns(
        {"_heavy": is_heavy, "_lot": key_bucket(4_096, "balance")}
    )
    rank = row_number().over(Window.partitionBy("_heavy").orderBy(desc("records"), KEY))
    heavy_keys = classified.filter("_heavy").withColumn(
        "consumer", element_at(_bigint_array(assignments), rank)
    )

    light_keys = classified.filter("NOT _heavy")
    window = SplitWindow(
        find_groups(light_keys, ["_heavy"]), ["_lot", KEY], col("_lot")
    )
    running_totals = window.running(light_keys, _poured=total(col("records")))
    upper_bounds = list(
        accumulate(_distribute_remaining_load(loads, total_records - sum(heavy_sizes)))
    )
    consumer_index = F.size(
        F.filter(_bigint_array(upper_bounds), lambda bound: bound < col("_poured"))
    )
    light_keys = running_totals.withColumn("consumer", consumer_index).drop("_poured")
    return heavy_keys.unionByName(light_keys).select(
        *key_loads.columns, col("consumer").cast("int")
    )


def _assign_largest_first(
    sizes: list[int], consumers: int
) -> tuple[list[int], list[int]]:
    """Greedily assign the descending `sizes`, returning the assignments and per-consumer loads."""
    load_heap = [(0, consumer) for consumer in range(consumers)]
    assignments, loads = [], [0] * consumers
    for size in sizes:
        consumer = load_heap[0][1]
        assignments.append(consumer)
        loads[consumer] += size
        heapq.heapreplace(load_heap, (loads[consumer], consumer))
    return assignments, loads


def _distribute_remaining_load(loads: list[int], remaining_load: int) -> list[int]:
    """Return each consumer's share of `remaining_load`, allocated to equalise the lowest loads."""
    prefix_sums = enumerate(accumulate(sorted(loads)), start=1)
    target_load = min(
        -(-(remaining_load + prefix_sum) // count) for count, prefix_sum in prefix_sums
    )
    return [max(0, target_load - load) for load in loads]


def _bigint_array(values: list[int]) -> Column:
    return expr(f"CAST(array({', '.join(map(str, values))}) AS array<bigint>)")
