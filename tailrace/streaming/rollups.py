"""Result tables over tailed records: current rows, totals, sessions and heavy hitters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    expr,
    lit,
    nth_value,
    pmod,
)
from pyspark.sql.types import StructType

from tailrace.errors import require_positive
from tailrace.functions.amounts import amount_total
from tailrace.functions.arithmetic import MINUTE, hour_start, to_epoch_micros, int_div
from tailrace.functions.positions import KEY, PARTITION
from tailrace.operators.versions import is_deleted, get_latest_records
from tailrace.session import run_concurrently
from tailrace.sources.feed import Feed
from tailrace.sources.folders import Folder
from tailrace.streaming.results import ResultTable


class CurrentRows(ResultTable):
    """The latest record per key, excluding keys whose latest record is a tombstone.

    Tombstones are retained in storage so a late-arriving older record cannot restore a deleted key.
    """

    def __init__(self, folder: Folder, source_schema: StructType, tombstone: str):
        super().__init__(folder, source_schema)
        self._tombstone = tombstone

    def summarise(self, records: DataFrame) -> DataFrame:
        return records

    def combine(self, summaries: DataFrame) -> DataFrame:
        return get_latest_records(summaries)

    def finish(self, summary: DataFrame) -> DataFrame:
        return summary.filter(~is_deleted(self._tombstone))


class DeliveryCounts(ResultTable):
    """The count of `delivered` records per partition."""

    def summarise(self, records: DataFrame) -> DataFrame:
        return records.select(PARTITION, lit(1).alias("delivered"))

    def combine(self, summaries: DataFrame) -> DataFrame:
        return summaries.groupBy(PARTITION).agg(F.sum("delivered").alias("delivered"))


class KeyTotals(ResultTable):
    """Per-key aggregates: reading count, count/sum/min/max of amounts, and latest event time."""

    COLUMNS = (KEY, "taken_at", "amount")

    def summarise(self, records: DataFrame) -> DataFrame:
        return records.selectExpr(
            KEY,
            "1 AS records",
            "int(amount IS NOT NULL) AS amounts",
            "amount AS amount_total",
            "amount AS amount_min",
            "amount AS amount_max",
            "taken_at AS last_taken_at",
        )

    def combine(self, summaries: DataFrame) -> DataFrame:
        return summaries.groupBy(KEY).agg(
            F.sum("records").alias("records"),
            F.sum("amounts").alias("amounts"),
            amount_total("amount_total"),
            F.min("amount_min").alias("amount_min"),
            F.max("amount_max").alias("amount_max"),
            F.max("last_taken_at").alias("last_taken_at"),
        )


class HourlyTotals(ResultTable):
    """Reading count and total amount per clock hour and metric. Late readings update their hour.

    Readings with a null timestamp or metric are written to `quarantine`.
    """

    def __init__(self, folder: Folder, source_schema: StructType):
        super().__init__(folder, source_schema)
        self.quarantine = Feed(folder / "quarantine", source_schema)
        self._is_usable = expr("taken_at IS NOT NULL AND metric IS NOT NULL")

    def merge(self, records: DataFrame, batch_no: int) -> None:
        merge_valid = super().merge
        run_concurrently(
            records.sparkSession,
            lambda: merge_valid(records.filter(self._is_usable), batch_no),
            lambda: self.quarantine.write(records.filter(~self._is_usable), batch_no),
        )

    def summarise(self, records: DataFrame) -> DataFrame:
        return records.select(
            hour_start("taken_at").alias("hour_start"),
            "metric",
            lit(1).alias("records"),
            col("amount").alias("amount_total"),
        )

    def combine(self, summaries: DataFrame) -> DataFrame:
        return summaries.groupBy("hour_start", "metric").agg(
            F.sum("records").alias("records"), amount_total("amount_total")
        )


class Sessions(ResultTable):
    """Per-key sessions in which consecutive readings are at most `gap_minutes` apart.

    Sessions are stored as intervals. Interval merging is order-independent, so a late
    reading simply merges with the adjacent sessions.
    """

    COLUMNS = (KEY, "taken_at", "amount")

    def __init__(self, folder: Folder, source_schema: StructType, gap_minutes: int):
        require_positive(gap_minutes=gap_minutes)
        super().__init__(folder, source_schema)
        self._gap = gap_minutes * MINUTE

    def summarise(self, records: DataFrame) -> DataFrame:
        return records.filter("taken_at IS NOT NULL").selectExpr(
            KEY,
            "taken_at AS first_taken_at",
            "taken_at AS last_taken_at",
            "1 AS records",
            "amount AS amount_total",
        )

    def combine(self, summaries: DataFrame) -> DataFrame:
        # Intervals that start in the same gap-sized bucket share a session. Pre-aggregate to one
        # row per key and bucket so the window never processes a hot key's individual readings.
        start_us = to_epoch_micros("first_taken_at")
        buckets = self._merged(
            summaries, int_div(start_us - pmod(start_us, self._gap), self._gap)
        )
        time_window = Window.partitionBy(KEY).orderBy("first_taken_at")
        max_prev_end_us = F.max(to_epoch_micros("last_taken_at")).over(
            time_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged = buckets.withColumn("_breaks", start_us - max_prev_end_us > self._gap)
        return self._merged(flagged, count_if("_breaks").over(time_window))

    @staticmethod
    def _merged(intervals: DataFrame, group_id: Column) -> DataFrame:
        grouped = intervals.withColumn("_group", group_id).groupBy(KEY, "_group")
        return grouped.agg(
            F.min("first_taken_at").alias("first_taken_at"),
            F.max("last_taken_at").alias("last_taken_at"),
            F.sum("records").alias("records"),
            amount_total("amount_total"),
        ).drop("_group")


class HeavyHitters(ResultTable):
    """Keys with at least `share` of all records, estimated with a fixed number of `counters`.

    Uses the mergeable Misra-Gries summary: when the counter limit is exceeded, every counter is
    decremented by the (`counters` + 1)-th largest count. Estimates never overcount, and
    undercount by at most `total / (counters + 1)`, regardless of record order. The row with
    a null key stores the total record count.
    """

    def __init__(
        self, folder: Folder, source_schema: StructType, share: float, counters: int
    ):
        require_positive(counters=counters)
        if share * (counters + 1) <= 1:
            raise ValueError(
                f"{counters} counters cannot find keys with a share of {share}"
            )
        super().__init__(folder, source_schema)
        self._share = share
        self._counters = counters

    def summarise(self, records: DataFrame) -> DataFrame:
        return records.selectExpr(
            f"explode(array({KEY}, NULL)) AS {KEY}", "1 AS counter"
        )

    def combine(self, summaries: DataFrame) -> DataFrame:
        key_counts = summaries.groupBy(KEY).agg(F.sum("counter").alias("counter"))
        top_counts = key_counts.orderBy(desc("counter"), KEY).limit(self._counters + 2)
        count_window = Window.partitionBy(col(KEY).isNull()).orderBy(desc("counter"))
        full_frame = count_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        decrement = coalesce(
            nth_value("counter", self._counters + 1).over(full_frame), lit(0)
        )
        return top_counts.withColumn("counter", col("counter") - decrement).filter(
            "counter > 0"
        )

    def finish(self, summary: DataFrame) -> DataFrame:
        total = summary.filter(col(KEY).isNull()).select(F.max("counter")).scalar()
        key_counts = summary.filter(col(KEY).isNotNull())
        estimates = key_counts.select(
            KEY, col("counter").alias("estimated_records"), total.alias("total")
        )
        min_share = self._share - 1 / (self._counters + 1)
        return estimates.filter(col("estimated_records") >= col("total") * min_share)
