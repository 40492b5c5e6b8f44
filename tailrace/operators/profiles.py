"""Skew, lateness and key activity metrics, for sizing consumers and their state."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    expr,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    min_by,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
    try_divide,
    when,
    xxhash64,
)

from tailrace.functions.arithmetic import DAY, HOUR, MINUTE, to_epoch_micros
from tailrace.functions.positions import KEY, OFFSET, PARTITION, POSITION
from tailrace.operators.catalog import generate_partition_codes
from tailrace.plans.offset_index import offset_block
from tailrace.plans.skew import find_groups
from tailrace.plans.windows import SplitWindow, highest

# Inclusive upper bound of each lateness band; anything beyond is "older".
LATENESS_BANDS = {"in_order": 0, "minute": MINUTE, "hour": HOUR, "day": DAY}

# A theta sketch of 2^14 hashes is exact up to that many keys, with 0.8% error beyond that.
DISTINCT_SKETCH_BITS = 14
# A KLL sketch of this size has a rank error below 0.15%, with 99% confidence.
QUANTILE_SKETCH_SIZE = 2_048


def compute_partition_loads(records: DataFrame, partition_count: int) -> DataFrame:
    """Return each declared partition's record and key counts, top key, and load-to-mean ratio."""
    key_counts = records.groupBy(PARTITION, KEY).count()
    zero_counts = generate_partition_codes(
        records.sparkSession, partition_count
    ).withColumn("count", lit(0))
    loads = (
        key_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy(PARTITION)
        .agg(
            F.sum("count").alias("records"),
            count(KEY).alias("key_count"),
            min_by(KEY, struct(-col("count"), KEY)).alias("top_key"),
            F.max("count").alias("top_key_records"),
        )
    )
    mean = records.select(count("*") / partition_count).scalar()
    return loads.withColumn(
        "load_ratio", coalesce(try_divide("records", mean), lit(0.0))
    )


def count_by_lateness_band(records: DataFrame, time_column: str) -> DataFrame:
    """Count records per partition and lateness band, relative to the running max event time."""
    event_times = records.select(
        *POSITION, to_epoch_micros(time_column).alias("moment")
    )
    window = SplitWindow(find_groups(records, [PARTITION]), [OFFSET], offset_block())
    lateness = col("latest") - col("moment")
    band = when(col("moment").isNull(), "no_time")
    for name, limit in LATENESS_BANDS.items():
        band = band.when(lateness <= limit, name)
    return (
        window.running(event_times, latest=highest(col("moment")))
        .groupBy(PARTITION, band.otherwise("older").alias("band"))
        .agg(count("*").alias("records"), F.max(lateness).alias("worst_micros"))
    )


def build_daily_key_sketches(records: DataFrame, time_column: str) -> DataFrame:
    """Return each day's exact `records` count and a theta sketch of its `keys`.

    Unlike HyperLogLog, a theta sketch's estimates depend only on the set of keys, not their order.
    Keys are hashed first because the sketch ignores empty strings, which are valid keys.
    """
    timestamped = records.filter(col(time_column).isNotNull())
    return timestamped.groupBy(to_date(time_column).alias("on_day")).agg(
        count("*").alias("records"),
        theta_sketch_agg(xxhash64(KEY), DISTINCT_SKETCH_BITS).alias("keys"),
    )


def estimate_active_keys(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct keys from `build_daily_key_sketches` output.

    A day may have several sketches, such as one per load.
    """

    def estimate_distinct(name: str) -> Column:
        return theta_sketch_estimate(
            theta_union_agg("keys", DISTINCT_SKETCH_BITS)
        ).alias(name)

    daily = sketches.groupBy("on_day").agg(
        F.sum("records").alias("records"), estimate_distinct("day_keys")
    )
    exploded = sketches.withColumn("age", expr("explode(sequence(0, 6))"))
    weekly = exploded.groupBy(date_add("on_day", "age").alias("on_day")).agg(
        estimate_distinct("week_keys")
    )
    return daily.join(weekly, "on_day")


def estimate_delay_quantiles(
    df: DataFrame,
    group_by: str,
    sent_at: str,
    received_at: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return each group's delay count, maximum delay, and estimates of the named quantiles.

    The KLL sketch stores integer microseconds, so each estimate is an observed delay.
    """
    delay = (to_epoch_micros(received_at) - to_epoch_micros(sent_at)).alias("delay")
    delays = df.dropna(subset=[sent_at, received_at]).select(group_by, delay)
    sketches = delays.groupBy(group_by).agg(
        count("*").alias("row_count"),
        F.max("delay").alias("max_micros"),
        kll_sketch_agg_bigint("delay", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    estimates = {
        name: kll_sketch_get_quantile_bigint("sketch", lit(rank))
        for name, rank in quantiles.items()
    }
    return sketches.withColumns(estimates).drop("sketch")
