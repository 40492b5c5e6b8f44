"""Consecutive row numbering per group, regardless of group size or ties.

A window function processes each group in a single task. Hot groups are instead split into evenly
sized sorted *runs* by group and sort key, and each run continues the previous run's numbering.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
)
from pyspark.sql.types import IntegralType, NumericType, TimestampNTZType, TimestampType

from tailrace.functions.arithmetic import to_epoch_micros
from tailrace.plans.skew import GroupProfile, broadcast_if_small
from tailrace.session import get_max_broadcast_rows
from tailrace.sources.folders import Folder

ROW_NUMBER = "_row_no"
ROWS_PER_RUN = 2_000_000
MAX_RUNS = 100_000
BUCKETS_PER_RUN = 8
SAMPLES_PER_BUCKET = 8
# Bucket unordered rows by hashing up to this many columns of these types, if selective enough.
MAX_HASH_COLUMNS = 4
NARROW_TYPES = (NumericType, TimestampNTZType, TimestampType)


def with_row_number(
    df: DataFrame, groups: GroupProfile, order_cols: Sequence[str], spill_dir: Folder
) -> DataFrame:
    """Add a zero-based `ROW_NUMBER` per group, ordered by `order_cols`. Ties break arbitrarily.

    Rows are returned in ascending runs, normally after a single shuffle. The group columns
    must be non-null integers. The result may read from the new directory `spill_dir`,
    which must not be deleted while the result is in use.
    """
    window = Window.partitionBy(*groups.columns).orderBy(
        *(order_cols or groups.columns)
    )
    row_number = F.row_number().over(window).cast("long") - 1
    if not groups.hot_sizes:
        return df.withColumn(ROW_NUMBER, row_number)
    spark = df.sparkSession
    group_cols = groups.columns
    hot_df = df.where(groups.is_hot)
    num_runs = estimate_run_count(spark, sum(groups.hot_sizes))
    numbered_df = _partition_by_histogram(hot_df, groups, order_cols, num_runs)
    if numbered_df is None:
        # Safe to broadcast: the segment count is at most listed groups plus runs, both capped.
        numbered_df = _partition_by_sampled_ranges(
            hot_df, group_cols, order_cols, num_runs, spill_dir / "listed", broadcast
        )
    if groups.is_unlisted is not None:
        unlisted_df = df.where(groups.is_unlisted)
        num_runs = estimate_run_count(spark, unlisted_df.count())
        folder = spill_dir / "unlisted"
        unlisted_df = _partition_by_sampled_ranges(
            unlisted_df, group_cols, order_cols, num_runs, folder, broadcast_if_small
        )
        numbered_df = numbered_df.unionByName(
            unlisted_df.sortWithinPartitions(*group_cols, ROW_NUMBER)
        )
    return numbered_df.unionByName(
        df.where(~groups.may_be_hot).withColumn(ROW_NUMBER, row_number)
    )


def sort_into_runs(
    df: DataFrame, groups: GroupProfile, order_cols: Sequence[str]
) -> DataFrame:
    """Sort each group by `order_cols` within one task, or across consecutive tasks if it is hot.

    Unlike Spark's range partitioning, this normally reads only narrow columns to find boundaries.
    """
    spark = df.sparkSession
    sort_cols = [*groups.columns, *order_cols]
    cold_df = df.where(~groups.may_be_hot).repartition(
        estimate_run_count(spark, 0), *groups.columns
    )
    if not groups.hot_sizes:
        return cold_df.sortWithinPartitions(*sort_cols)
    hot_df = df.where(groups.is_hot)
    num_runs = estimate_run_count(spark, sum(groups.hot_sizes))
    numbered_df = _partition_by_histogram(hot_df, groups, order_cols, num_runs)
    hot_df = (
        hot_df.repartitionByRange(num_runs, *sort_cols)
        if numbered_df is None
        else numbered_df.drop(ROW_NUMBER)
    )
    if groups.is_unlisted is not None:
        unlisted_df = df.where(groups.is_unlisted)
        num_runs = estimate_run_count(spark, unlisted_df.count())
        hot_df = hot_df.unionByName(
            unlisted_df.repartitionByRange(num_runs, *sort_cols)
        )
    return hot_df.unionByName(cold_df).sortWithinPartitions(*sort_cols)


def estimate_run_count(spark: SparkSession, row_count: int) -> int:
    """Estimate how many runs are needed to use every core and sort each run in memory."""
    return min(
        max(spark.sparkContext.defaultParallelism, row_count // ROWS_PER_RUN), MAX_RUNS
    )


def _partition_by_histogram(
    df: DataFrame, groups: GroupProfile, order_cols: Sequence[str], num_runs: int
) -> DataFrame | None:
    """Count rows in small deterministic buckets, pack the buckets into runs and number the rows.

    Returns None if the values are not distinct enough to split the rows, or if the number of
    buckets required would exceed the broadcast limit.
    """
    spark = df.sparkSession
    group_cols = groups.columns
    group_sizes = groups.hot_sizes
    run_size = math.ceil(sum(group_sizes) / num_runs)
    num_buckets = min(
        BUCKETS_PER_RUN * num_runs, get_max_broadcast_rows(spark) // len(group_sizes)
    )
    if max(group_sizes) > num_buckets * run_size:
        return None
    bucket_keys = [*group_cols, "_cell"]
    for bucketed_df in _candidate_bucketings(
        df, sum(group_sizes), order_cols, num_buckets
    ):
        buckets = (
            bucketed_df.groupBy(*bucket_keys)
            .count()
            .toArrow()
            .to_pandas()
            .sort_values(bucket_keys)
        )
        bucket_sizes = buckets.pop("count")
        if not bucket_sizes.gt(run_size).any():
            break
    else:
        return None
    # Assign buckets to runs by cumulative size. A row's number within its group is then its
    # index within its run plus the offset of the run's start from the group's start.
    bucket_start = bucket_sizes.cumsum() - bucket_sizes
    buckets["_run"] = (bucket_start // run_size).astype("int32")
    run_start = bucket_start.groupby(buckets["_run"]).transform("min")
    buckets["_shift"] = run_start - bucket_start.groupby(
        [buckets[name] for name in group_cols]
    ).transform("min")
    run_lookup = broadcast(
        spark.createDataFrame(pa.Table.from_pandas(buckets, preserve_index=False))
    )
    return (
        bucketed_df.join(run_lookup, bucket_keys, "left")
        .repartitionById(max(buckets["_run"].tolist(), default=0) + 1, "_run")
        .sortWithinPartitions(*group_cols, *order_cols)
        .select(
            *df.columns, (_row_index_in_partition() + col("_shift")).alias(ROW_NUMBER)
        )
    )


def _candidate_bucketings(
    df: DataFrame, row_count: int, order_cols: Sequence[str], num_buckets: int
) -> Iterator[DataFrame]:
    """Yield bucketings whose `_cell` ID is non-decreasing in `order_cols`, cheapest to count first.

    Yields nothing unless `order_cols` is empty or starts with an integer or `timestamp_ntz` column.
    """
    if not order_cols:
        narrow_cols = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, NARROW_TYPES)
        ]
        hashable_cols = [
            name
            for name, dtype in df.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
        for hash_cols in (narrow_cols[:MAX_HASH_COLUMNS], hashable_cols):
            yield df.withColumn("_cell", pmod(F.hash(*hash_cols), lit(num_buckets)))
        return
    match df.schema[order_cols[0]].dataType:
        case TimestampNTZType():
            leading_key = to_epoch_micros(order_cols[0])
        case IntegralType():
            leading_key = col(order_cols[0])
        case _:
            return
    keyed_df = df.withColumn(
        "_lead", coalesce(leading_key, lit(-(2**63))).cast("double")
    )
    # As in Spark's range partitioning, the sample only determines the bucket boundaries.
    sample_df = keyed_df.select("_lead").sample(
        min(1.0, SAMPLES_PER_BUCKET * num_buckets / row_count), seed=0
    )
    boundaries = np.sort(sample_df.toArrow()["_lead"].to_numpy())[::SAMPLES_PER_BUCKET]
    splits = [-math.inf, *np.union1d(boundaries, [0.0]).tolist(), math.inf]
    yield Bucketizer(splits=splits, inputCol="_lead", outputCol="_cell").transform(
        keyed_df
    )


def _partition_by_sampled_ranges(
    df: DataFrame,
    group_cols: list[str],
    order_cols: Sequence[str],
    num_runs: int,
    spill_dir: Folder,
    apply_join_hint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Range-sort into runs and number the rows. A round-robin repartition first splits duplicates.

    The runs are materialised in `spill_dir` because their boundaries are sampled and must stay
    stable between counting and numbering, and across task retries. They are then joined to a
    lookup with one row per (group, run) segment, using `apply_join_hint` to set the join strategy.
    """
    spilled_df = spill_dir.save(
        df.repartition(4 * num_runs)
        .withColumn("_origin", spark_partition_id())
        .repartitionByRange(num_runs, *group_cols, *order_cols, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*group_cols, *order_cols)
        .withColumns(
            {"_run": spark_partition_id(), "_place": _row_index_in_partition()}
        )
    )
    segments = spilled_df.groupBy(*group_cols, "_run").agg(
        count("*").alias("_size"), F.max("_place").alias("_last_place")
    )
    last_row_number = (
        F.sum("_size").over(Window.partitionBy(*group_cols).orderBy("_run")) - 1
    )
    row_offsets = segments.select(
        *group_cols, "_run", (last_row_number - col("_last_place")).alias("_shift")
    )
    row_number = (col("_place") + col("_shift")).alias(ROW_NUMBER)
    return spilled_df.join(apply_join_hint(row_offsets), [*group_cols, "_run"]).select(
        *df.columns, row_number
    )


def _row_index_in_partition() -> Column:
    """Return the zero-based row index in a Spark partition: the low 33 bits of the monotonic ID."""
    return monotonically_increasing_id().bitwiseAND(2**33 - 1)
