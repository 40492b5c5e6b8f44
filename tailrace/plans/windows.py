"""Skew-aware running totals, previous values and as-of lookups.

`Window.partitionBy(key)` sends each key to a single task. This module splits a hot group into
consecutive slices of its sort order. Each slice is windowed independently, then merged with the
aggregate of the preceding slices, computed from one pre-aggregated row per slice. If those rows
are still too many for one task, they are split recursively. Other groups use a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    shiftright,
    when,
)

from tailrace.plans.skew import GroupProfile, find_groups, salted_join

SLICE = "_slice"
IS_PROBE = "_asking"
# Slices are only counted if a group has more rows than this; smaller groups cannot exceed it.
MAX_SLICES = 1_000_000
# Slice IDs that differ only in this many low bits form one slice at the next recursion level.
LEVEL_BITS = 16


class RunningAggregate(NamedTuple):
    """An aggregate over a group's rows up to the current row. Null values are ignored."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    inclusive: bool = True
    backward: bool = False

    def before(self) -> RunningAggregate:
        """Return the same aggregate over the rows strictly before the current row."""
        return self._replace(inclusive=False)

    def after(self) -> RunningAggregate:
        """Return the same aggregate over the rows strictly after the current row."""
        return self._replace(inclusive=False, backward=True)


def total(value: Column) -> RunningAggregate:
    """Return a running sum, which is null until the first non-null value."""
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def highest(value: Column) -> RunningAggregate:
    """Return a running maximum. For a struct led by the sort key, this is the latest value."""
    return RunningAggregate(value, F.max, greatest)


def lowest(value: Column) -> RunningAggregate:
    """Return a running minimum."""
    return RunningAggregate(value, F.min, least)


class SplitWindow:
    """An ordered window that splits hot groups across tasks.

    Args:
        profile: The grouping columns and their hot groups. The columns must not be null; wrap
            nullable ones in a struct.
        order_cols: The columns to sort by within each group.
        slices: An integer expression that splits a hot group into slices small enough for one
            task. It must be non-decreasing in `order_cols`.
    """

    def __init__(
        self, profile: GroupProfile, order_cols: Sequence[str], slices: Column
    ):
        self._groups = profile
        self._group = profile.columns
        self._order = list(order_cols)
        self._slices = slices

    def running(self, df: DataFrame, **aggs: RunningAggregate) -> DataFrame:
        """Add one column per running aggregate to `df`."""
        if not self._groups.hot_sizes:
            return df.withColumns(
                {n: self._within(self._group, agg) for n, agg in aggs.items()}
            )
        is_hot = self._groups.may_be_hot
        slice_keys = [*self._group, SLICE]
        sliced_df = df.withColumn(SLICE, when(is_hot, self._slices).otherwise(0))
        carry_df = self._carried_in(sliced_df.filter(is_hot), aggs)
        merged_cols = (
            agg.merge(col(f"_carried_{name}"), self._within(slice_keys, agg)).alias(
                name
            )
            for name, agg in aggs.items()
        )
        return sliced_df.join(carry_df, slice_keys, "left").select(
            *df.columns, *merged_cols
        )

    def _within(self, partition_cols: list[str], agg: RunningAggregate) -> Column:
        return agg.aggregate(agg.value).over(
            _window_frame(partition_cols, self._order, agg)
        )

    def _carried_in(
        self, sliced_df: DataFrame, aggs: dict[str, RunningAggregate]
    ) -> DataFrame:
        partials_df = sliced_df.groupBy(*self._group, SLICE).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items())
        )
        partials_df = partials_df.withColumnRenamed(SLICE, "_summed")
        if max(self._groups.hot_sizes) > MAX_SLICES:
            profile = find_groups(partials_df, self._group)
        else:
            profile = GroupProfile(self._group, [], lit(False))
        carry_aggs = {
            f"_carried_{name}": agg.before()._replace(value=col(name))
            for name, agg in aggs.items()
        }
        window = SplitWindow(profile, ["_summed"], shiftright("_summed", LEVEL_BITS))
        carry_df = window.running(partials_df, **carry_aggs)
        return carry_df.select(*self._group, col("_summed").alias(SLICE), *carry_aggs)


def aggregate_as_of(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    as_of_col: str,
    slices: Column,
    **aggs: RunningAggregate,
) -> DataFrame:
    """For each probe row, aggregate the facts with the same keys at or before its `as_of_col`.

    Probes and facts are unioned into one sorted timeline instead of being joined, so the cost
    grows with their combined size. `facts` must be unique on `keys` and `as_of_col`, and the
    aggregate inputs must be null wherever the fact-only columns are null. To look forward
    instead of backward, negate `as_of_col`.
    """
    profile = find_groups(probes.select(*keys).unionByName(facts.select(*keys)), keys)
    window = SplitWindow(profile, [as_of_col, IS_PROBE], slices)

    def look_up(df: DataFrame) -> DataFrame:
        timeline = facts.withColumn(IS_PROBE, lit(False)).unionByName(
            df.withColumn(IS_PROBE, lit(True)), allowMissingColumns=True
        )
        return (
            window.running(timeline, **aggs).filter(IS_PROBE).select(*df.columns, *aggs)
        )

    skew = profile.refined(probes, as_of_col)
    if not skew.hot_sizes:
        return look_up(probes)
    # Slicing cannot split probes with the same as-of value, so deduplicate them and join back.
    return salted_join(probes, look_up(probes.select(*skew.columns).distinct()), skew)


def fill_missing_steps(
    df: DataFrame, key: str, step: str, first: int, last: int
) -> DataFrame:
    """Fill gaps so that each key has a row for every `step` from `first` to `last`.

    All other columns are null in the added rows. `df` must have at most one row per key and
    step, all within that range.
    """
    window = Window.partitionBy(key).orderBy(step)
    start = when(lag(step).over(window).isNull(), first).otherwise(col(step))
    end = coalesce(lead(step).over(window) - 1, lit(last))
    ranges_df = df.withColumn("_step", sequence(start, end))
    exploded_df = ranges_df.withColumn("_step", explode("_step"))
    is_original = col("_step") == col(step)
    masked_cols = {
        name: when(is_original, col(name)) for name in df.columns if name != key
    }
    return exploded_df.withColumns(masked_cols | {step: col("_step")}).drop("_step")


def _window_frame(
    keys: list[str], order_cols: list[str], agg: RunningAggregate
) -> WindowSpec:
    direction = desc if agg.backward else asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order_cols))
    return window.rowsBetween(Window.unboundedPreceding, 0 if agg.inclusive else -1)
