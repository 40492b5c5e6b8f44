"""Interval join of two streams by key, counting the events that follow each trigger record.

Spark's stream-stream join emits every matching pair, which is quadratic for a hot key, and
requires a watermark for outer joins. This join counts by subtracting running totals, and stores
both sides partitioned by day, so either side may arrive first, with no limit on lateness. Each
batch reads only the day partitions that its timestamps can match.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    to_date,
    when,
)
from pyspark.sql.types import StructType

from tailrace.functions.arithmetic import MINUTE, to_epoch_micros, int_div
from tailrace.functions.positions import ENVELOPE, KEY
from tailrace.plans.skew import bloom_prefilter
from tailrace.plans.windows import aggregate_as_of, lowest, total
from tailrace.session import cached, run_concurrently
from tailrace.sources.dataset import ENVELOPE_COLUMNS
from tailrace.sources.folders import Folder
from tailrace.streaming.results import ResultTable
from tailrace.streaming.routing import DailyArchive, folder_day

TRIGGER_COLUMNS = [*ENVELOPE, "at"]


def aggregate_follow_ups(
    triggers: DataFrame, events: DataFrame, within: timedelta
) -> DataFrame:
    """For each trigger, count the `events` with the same key in the interval `[at, at + within)`.

    `triggers` has key, position and `at`. `events` has one row per key and `at`, with the count
    in its `events` column. The result adds `events` (0 if none match) and `first_event_at`.
    """
    interval_micros = within // timedelta(microseconds=1)
    edges = expr("explode(array(0, 1))").alias("edge")
    # Negate the timestamps to turn the forward lookup into a backward as-of lookup.
    negated_time = -(to_epoch_micros("at") + col("edge").cast("long") * interval_micros)
    running_totals = aggregate_as_of(
        triggers.select(*TRIGGER_COLUMNS, edges).withColumn("point", negated_time),
        events.select(
            KEY,
            (-to_epoch_micros("at")).alias("point"),
            col("at").alias("event_at"),
            "events",
        ),
        [KEY],
        "point",
        int_div(col("point"), MINUTE),
        from_here=total(col("events")),
        next_at=lowest(col("event_at")),
    )
    event_count = coalesce(F.sum(expr("from_here * (1 - 2 * edge)")), lit(0))
    return running_totals.groupBy(*TRIGGER_COLUMNS).agg(
        event_count.alias("events"),
        when(event_count > 0, F.min("next_at")).alias("first_event_at"),
    )


class FollowUpJoin:
    """Incrementally maintains `aggregate_follow_ups` over two streams in a result table."""

    def __init__(self, folder: Folder, within: timedelta):
        trigger_ddl = f"{ENVELOPE_COLUMNS}, at timestamp_ntz"
        event_ddl = f"{KEY} string, at timestamp_ntz, events bigint"
        result_ddl = f"{trigger_ddl}, events bigint, first_event_at timestamp_ntz"
        self._causes = DailyArchive(
            folder / "causes", StructType.fromDDL(trigger_ddl), "at"
        )
        self._events = DailyArchive(
            folder / "events", StructType.fromDDL(event_ddl), "at"
        )
        self._result = _FollowUpTotals(
            folder / "result", StructType.fromDDL(result_ddl)
        )
        self._within = within

    @staticmethod
    def interleave(
        triggers: DataFrame,
        trigger_time_column: str,
        events: DataFrame,
        event_time_column: str,
    ) -> DataFrame:
        """Union the trigger and event streams into the single stream that `write` expects."""
        triggers = triggers.selectExpr(
            *ENVELOPE, f"`{trigger_time_column}` AS at", "true AS is_cause"
        )
        events = events.selectExpr(
            *ENVELOPE, f"`{event_time_column}` AS at", "false AS is_cause"
        )
        return triggers.unionByName(events)

    def write(self, batch_df: DataFrame, batch_no: int) -> None:
        """Join new triggers with all events, and earlier triggers with the new events."""
        with cached(batch_df):
            triggers = batch_df.filter("is_cause").select(*TRIGGER_COLUMNS)
            new_events = batch_df.filter("NOT is_cause AND at IS NOT NULL")
            event_counts = new_events.groupBy(KEY, "at").agg(count("*").alias("events"))
            event_days, trigger_days = self._days_in_reach(batch_df)
            earlier_events = bloom_prefilter(
                self._events.read_days(event_days, batch_no), triggers, [KEY]
            )
            earlier_triggers = bloom_prefilter(
                self._causes.read_days(trigger_days, batch_no), new_events, [KEY]
            )
            grouped_events = event_counts.unionByName(earlier_events).groupBy(KEY, "at")
            result_df = aggregate_follow_ups(
                triggers,
                grouped_events.agg(F.sum("events").alias("events")),
                self._within,
            )
            if batch_no:
                corrections = aggregate_follow_ups(
                    earlier_triggers, event_counts, self._within
                )
                result_df = result_df.unionByName(corrections.filter("events > 0"))
            run_concurrently(
                batch_df.sparkSession,
                lambda: self._result.merge(result_df, batch_no),
                lambda: self._causes.write(triggers, batch_no),
                lambda: self._events.write(event_counts, batch_no),
            )

    def read(self) -> DataFrame:
        """Return one row per trigger seen so far."""
        return self._result.read()

    def _days_in_reach(self, batch_df: DataFrame) -> tuple[list[str], list[str]]:
        """Return the event days to read for new triggers, and the trigger days for new events."""
        interval_start = when(col("is_cause"), col("at")).otherwise(
            col("at") - self._within
        )
        days = sequence(to_date(interval_start), to_date(interval_start + self._within))
        days_df = batch_df.select("is_cause", explode(days).alias("day")).distinct()
        rows = days_df.select("is_cause", folder_day(col("day"))).collect()
        return [day for is_trigger, day in rows if is_trigger], [
            day for is_trigger, day in rows if not is_trigger
        ]


class _FollowUpTotals(ResultTable):
    def summarise(self, records: DataFrame) -> DataFrame:
        return records

    def combine(self, summaries: DataFrame) -> DataFrame:
        return summaries.groupBy(*TRIGGER_COLUMNS).agg(
            F.sum("events").alias("events"),
            F.min("first_event_at").alias("first_event_at"),
        )
