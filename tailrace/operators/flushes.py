"""Backfill recorded arrivals into the batches that their writers would have flushed.

A writer flushes a batch when it reaches `flush_count` rows, or when its timer ticks. Ticks
occur every `flush_ms` after the writer opens, and count-based flushes do not reset the timer.
A row's batch can therefore be derived from its tick and its row number in it, without a replay.
"""

from __future__ import annotations

from enum import Flag, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tailrace.errors import require_positive
from tailrace.functions.arithmetic import to_epoch_micros, int_div, ceil_div
from tailrace.plans.numbering import ROW_NUMBER, with_row_number
from tailrace.plans.skew import GroupProfile, find_groups, salted_join
from tailrace.plans.windows import SplitWindow, total
from tailrace.session import run_concurrently
from tailrace.sources.folders import Folder
from tailrace.sources.table import REFUSAL

DEFAULT_FLUSH_COUNT = 50_000
DEFAULT_FLUSH_MS = 30_000

ARRIVAL_ORDER = ("arrived_at", "arrival_id")
TICKS_PER_SLICE = 65_536
# Number of consecutive batches from one writer that hash to the same bucket (`shelf`).
BATCHES_IN_A_ROW = 65_536
SHELVES_FILE = "_shelves.json"


class FlushTrigger(Flag):
    """The condition that flushes a batch; combine both with `|` for whichever comes first."""

    COUNT = auto()
    TIME = auto()


class BatchArchive:
    """An archive of arrivals, keyed by `writer_id` and `batch_no`.

    Batches can be as small as one row, so one file per batch would create too many small files.
    Instead they are hashed by writer and batch range into buckets, the `shelf` partitions.
    `read_batch` prunes to one bucket, then skips other batches using the Parquet statistics
    of the sorted files.
    """

    def __init__(self, folder: Folder):
        self._archive = folder / "archive"
        self._batches = self._archive / "batches"
        self._quarantine = self._archive / "quarantine"
        self._folder = folder

    def backfill(
        self,
        arrivals: DataFrame,
        writers: DataFrame,
        trigger: FlushTrigger,
        shelves: int = 8,
    ) -> None:
        """Split `arrivals` into batches and write them, quarantining rows of invalid writers.

        Batches are numbered from 0 per writer, or by tick when only the time trigger is set.
        The archive is published atomically, and a retry after that is a no-op.
        """
        require_positive(shelves=shelves)
        if self._archive.exists():
            return
        writer_groups = find_groups(arrivals, ["writer_id"])
        validated = _with_flush_settings(arrivals, writer_groups, writers, trigger)
        accepted = validated.filter(col(REFUSAL).isNull())
        rejected = validated.filter(col(REFUSAL).isNotNull()).select(
            *arrivals.columns, REFUSAL
        )

        def write_batches(target: Folder) -> StructType:
            with self._folder.draft() as spill_dir:
                batched = _with_batch_no(accepted, writer_groups, trigger, spill_dir)
                bucket = _shelf(col("writer_id"), col("batch_no"), shelves).alias(
                    "shelf"
                )
                df = batched.select(
                    *arrivals.columns, "batch_no", "tick", "flush_count", bucket
                )
                sorted_df = df.sortWithinPartitions(
                    "shelf", "writer_id", "batch_no", *ARRIVAL_ORDER
                )
                sorted_df.write.partitionBy("shelf").parquet(target.path)
            return df.schema

        with self._folder.draft() as staging:
            schema, _ = run_concurrently(
                self._folder.spark,
                lambda: write_batches(staging / self._batches.name),
                lambda: (staging / self._quarantine.name).save(rejected),
            )
            staging.write_json(
                SHELVES_FILE, {"shelves": shelves, "schema": schema.jsonValue()}
            )
            staging.publish(self._archive)

    def read_batch(self, writer_id: int, batch_no: int) -> DataFrame:
        """Return the rows of one batch."""
        num_buckets = self._archive.read_json(SHELVES_FILE)["shelves"]
        in_bucket = col("shelf") == _shelf(lit(writer_id), lit(batch_no), num_buckets)
        in_batch = (col("writer_id") == writer_id) & (col("batch_no") == batch_no)
        return self._read().filter(in_bucket & in_batch).drop("shelf")

    def read_quarantine(self) -> DataFrame:
        """Return the quarantined rows, with the rejection reason in `_refusal`."""
        return self._folder.spark.read.parquet(self._quarantine.path)

    def summary(self) -> DataFrame:
        """Return each stored batch's flush reason, row count, and first and last arrival IDs."""
        arrival = struct(*ARRIVAL_ORDER)
        is_full = count("*") == F.max("flush_count")
        return (
            self._read()
            .groupBy("writer_id", "batch_no", "tick")
            .agg(
                when(is_full, "count").otherwise("time").alias("reason"),
                count("*").alias("row_count"),
                F.min(arrival)["arrival_id"].alias("first_arrival_id"),
                F.max(arrival)["arrival_id"].alias("last_arrival_id"),
            )
        )

    def _read(self) -> DataFrame:
        schema = self._archive.read_json(SHELVES_FILE)["schema"]
        return self._batches.read(StructType.fromJson(schema))


def _shelf(writer_id: Column, batch_no: Column, shelves: int) -> Column:
    batch_range = int_div(batch_no.cast("long"), BATCHES_IN_A_ROW)
    return pmod(xxhash64(writer_id.cast("long"), batch_range), lit(shelves)).cast("int")


def _with_flush_settings(
    arrivals: DataFrame,
    writer_groups: GroupProfile,
    writers: DataFrame,
    trigger: FlushTrigger,
) -> DataFrame:
    """Add `flush_count` and `tick` (null if their trigger is off), and any rejection reason."""
    limit = coalesce("flush_count", lit(DEFAULT_FLUSH_COUNT))
    interval = coalesce("flush_ms", lit(DEFAULT_FLUSH_MS))
    settings = writers.select(
        "writer_id",
        to_epoch_micros("opened_at").alias("_opened"),
        when(lit(FlushTrigger.COUNT in trigger), limit).alias("flush_count"),
        when(lit(FlushTrigger.TIME in trigger), interval).alias("_interval"),
    )
    reason = (
        when(col("_opened").isNull(), "unknown_writer")
        .when(col("flush_count") < 1, "bad_flush_count")
        .when(col("_interval") < 1, "bad_flush_interval")
    )
    elapsed_ms = int_div(
        greatest(to_epoch_micros("arrived_at") - col("_opened"), lit(0)), 1_000
    )
    tick = when(col("_interval") > 0, int_div(elapsed_ms, col("_interval")) + 1)
    return salted_join(arrivals, settings, writer_groups).withColumns(
        {REFUSAL: reason, "tick": tick}
    )


def _with_batch_no(
    df: DataFrame, writer_groups: GroupProfile, trigger: FlushTrigger, spill_dir: Folder
) -> DataFrame:
    """Add `batch_no` and colocate the rows of each batch."""
    if trigger == FlushTrigger.TIME:
        return df.hint("rebalance", "writer_id", "tick").withColumn(
            "batch_no", col("tick")
        )
    batch_index = int_div(col(ROW_NUMBER), col("flush_count"))
    if trigger == FlushTrigger.COUNT:
        return with_row_number(df, writer_groups, ARRIVAL_ORDER, spill_dir).withColumn(
            "batch_no", batch_index
        )

    tick_groups = writer_groups.refined(df, "tick")
    batch_count = ceil_div(count("*"), F.max("flush_count"))
    ticks = df.groupBy(*tick_groups.columns).agg(batch_count.alias("_batches"))
    window = SplitWindow(writer_groups, ["tick"], int_div(col("tick"), TICKS_PER_SLICE))
    prior_counts = window.running(ticks, _earlier=total(col("_batches")).before())
    joined = salted_join(
        with_row_number(df, tick_groups, ARRIVAL_ORDER, spill_dir),
        prior_counts,
        tick_groups,
    )
    return joined.withColumn("batch_no", zeroifnull("_earlier") + batch_index)
