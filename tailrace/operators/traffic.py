"""Traffic forecasting and anomaly detection based on each partition's weekly seasonality.

Records are first aggregated into hourly counts, so downstream steps process one row per
partition and hour regardless of input size.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    greatest,
    least,
    lit,
    log,
    make_dt_interval,
    max_by,
    percentile,
    signum,
    sqrt,
    to_date,
    try_divide,
    var_samp,
    weekday,
    when,
    zeroifnull,
)

from tailrace.errors import require_positive
from tailrace.functions.arithmetic import hour_start
from tailrace.functions.positions import PARTITION
from tailrace.plans.windows import fill_missing_steps

RUN_HOURS = 3
# Even an hour with no historical traffic may receive an occasional record.
MIN_EXPECTED_COUNT = 0.05
# Clocks that have been reset restart from 1970, 1980 or 2000.
MIN_VALID_DATE = date(2001, 1, 1)


def count_by_hour(
    records: DataFrame, time_col: str, start_date: date, days: int
) -> DataFrame:
    """Return zero-filled hourly record counts for each partition with records in the period."""
    require_positive(days=days)
    start = lit(start_date).cast("timestamp_ntz")
    in_period = (col(time_col) >= start) & (
        col(time_col) < start + timedelta(days=days)
    )
    hour_index = (24 * datediff(time_col, lit(start_date)) + F.hour(time_col)).alias(
        "hour_no"
    )
    counts = records.filter(in_period).groupBy(PARTITION, hour_index).count()
    return fill_missing_steps(counts, PARTITION, "hour_no", 0, 24 * days - 1).select(
        PARTITION,
        (start + make_dt_interval(hours="hour_no")).alias("hour_start"),
        zeroifnull("count").alias("records"),
    )


def forecast_week(
    records: DataFrame, time_col: str, start_date: date, weeks: int
) -> DataFrame:
    """Train on `weeks` weeks and return the next week's `predicted` and `actual` hourly counts.

    The mean per weekday and hour is noisy with only a few weeks of data. The product of the daily
    and weekly profiles is smooth, but misses effects such as a Sunday-night job. The forecast uses
    that product as a baseline and adds the fraction of the mean's residual that week-to-week
    noise does not explain (James-Stein shrinkage).
    """
    require_positive(weeks=weeks)
    hourly_counts = _with_calendar(
        count_by_hour(records, time_col, start_date, 7 * (weeks + 1))
    )
    is_training = to_date("hour_start") < lit(start_date + timedelta(weeks=weeks))
    training_count = when(is_training, col("records"))
    hour_of_week_stats = hourly_counts.groupBy(PARTITION, "weekday", "hour").agg(
        F.max("hour_start").alias("hour_start"),
        max_by("records", "hour_start").alias("actual"),
        avg(training_count).alias("mean"),
        (var_samp(training_count) / weeks).alias("noise"),
    )
    partition_window = Window.partitionBy(PARTITION)
    smoothed = hour_of_week_stats.withColumn(
        "smooth", _seasonal_baseline("mean")
    ).filter(col("smooth").isNotNull())
    residual = col("mean") - col("smooth")
    degrees_of_freedom = (7 - 1) * (24 - 1)
    shrinkage = try_divide(
        avg("noise").over(partition_window),
        F.sum(residual**2).over(partition_window) / degrees_of_freedom,
    )
    predicted = col("mean") - least(shrinkage, lit(1.0)) * residual
    return smoothed.select(
        PARTITION,
        "hour_start",
        "actual",
        greatest(predicted, lit(0.0)).alias("predicted"),
    )


def count_observed_hours(records: DataFrame, time_col: str) -> DataFrame:
    """Return hourly counts from the first record to the last, zero-filling gaps of any length.

    The remaining hours of a partial day are excluded rather than counted as zero.
    """
    bounds = records.agg(
        F.min(hour_start(time_col)), F.max(hour_start(time_col))
    ).first()
    if bounds[0] is None:
        return count_by_hour(records, time_col, MIN_VALID_DATE, days=1)
    first, last = bounds
    hourly_counts = count_by_hour(
        records, time_col, first.date(), (last.date() - first.date()).days + 1
    )
    return hourly_counts.filter(
        f"hour_start BETWEEN TIMESTAMP_NTZ '{first}' AND TIMESTAMP_NTZ '{last}'"
    )


def build_traffic_report(
    records: DataFrame,
    time_col: str,
    since: date = MIN_VALID_DATE,
    until: date | None = None,
) -> DataFrame:
    """Report load anomalies over the full history, plus counts of records with invalid timestamps.

    Timestamps dated before `since` or after `until` (default: tomorrow) are reported by hour as
    `wrong_clock`. Null timestamps are reported per partition as `no_time`. Both kinds of row
    have null `expected` and `score` values.
    """
    until = until or date.today() + timedelta(days=1)
    is_valid_time = to_date(time_col).between(since, until).eqNullSafe(True)
    kind = (
        when(col(time_col).isNull(), "no_time").otherwise("wrong_clock").alias("kind")
    )
    hour = hour_start(time_col).alias("hour_start")
    invalid_groups = records.filter(~is_valid_time).groupBy(PARTITION, hour, kind)
    anomalies = detect_load_anomalies(
        count_observed_hours(records.filter(is_valid_time), time_col)
    )
    return anomalies.unionByName(
        invalid_groups.agg(F.count("*").alias("records")), allowMissingColumns=True
    )


def detect_load_anomalies(
    hourly_counts: DataFrame, threshold: float = 4.0, factor: float = 2.0
) -> DataFrame:
    """Find each partition's traffic spikes (`surge`) and drops (`drought`) in `count_by_hour` output.

    Expected counts follow the partition's daily and weekly seasonality. An hour is flagged if it
    deviates by more than `factor` times and its `score`, in standard deviations, reaches
    `threshold` in magnitude. An outage in a low-volume partition may not be significant in any
    single hour, so the score is the strongest across the hour and the rolling windows containing
    it, at both partition and table level. `scope` indicates whether the whole table was affected.
    """
    partition_window = Window.partitionBy(PARTITION)
    hour_window = Window.partitionBy("hour_start")
    time_window = partition_window.orderBy("hour_start")
    trailing = time_window.rowsBetween(1 - RUN_HOURS, 0)
    leading = time_window.rowsBetween(0, RUN_HOURS - 1)
    metrics = ("records", "expected", "variance")
    table_totals = {f"table_{name}": F.sum(name).over(hour_window) for name in metrics}
    actual = col("records")
    expected = col("expected")
    direction = col("side")
    deviation_sign = when(actual > expected * factor, 1).when(
        actual < expected / factor, -1
    )

    def compute_max_score(metric_cols: Iterable[str], rolling_score_col: str) -> Column:
        extremes = (
            F.max(rolling_score_col).over(leading),
            F.min(rolling_score_col).over(leading),
        )
        return greatest(
            *(
                direction * score
                for score in (_signed_deviance(*map(col, metric_cols)), *extremes)
            )
        )

    scored = (
        _with_expected_counts(hourly_counts)
        .withColumns(table_totals)
        .withColumns(
            {
                "side": deviation_sign,
                "own_run": _signed_deviance(
                    *(F.sum(name).over(trailing) for name in metrics)
                ),
                "table_run": _signed_deviance(
                    *(F.sum(name).over(trailing) for name in table_totals)
                ),
            }
        )
        .withColumns(
            {
                "own": compute_max_score(metrics, "own_run"),
                "table": compute_max_score(table_totals, "table_run"),
            }
        )
    )
    return scored.filter(greatest("own", "table") >= threshold).select(
        PARTITION,
        "hour_start",
        when(direction > 0, "surge").otherwise("drought").alias("kind"),
        when(col("table") >= threshold, "table").otherwise("partition").alias("scope"),
        "records",
        F.round("expected", 4).alias("expected"),
        F.round(direction * greatest("own", "table"), 2).alias("score"),
    )


def _with_expected_counts(hourly_counts: DataFrame) -> DataFrame:
    """Add each hour's `expected` count and its `variance`.

    To keep spikes and outages from biasing the baseline, counts are capped at the 99th percentile
    and days with no records in the whole table are excluded. Traffic is bursty, so the Poisson
    variance is scaled by an estimated overdispersion factor.
    """
    partition_window = Window.partitionBy(PARTITION)
    training_count = col("usual")
    expected = col("expected")
    is_active_day = F.sum("records").over(Window.partitionBy(to_date("hour_start"))) > 0
    cap = greatest(percentile(training_count, 0.99).over(partition_window), lit(1))
    baseline = coalesce(
        _seasonal_baseline("usual"),
        avg(training_count).over(Window.partitionBy(PARTITION, "hour")),
    )
    squared_error = F.sum((training_count - expected) ** 2).over(partition_window)
    dispersion = squared_error / F.sum(when(training_count.isNotNull(), expected)).over(
        partition_window
    )
    return (
        _with_calendar(hourly_counts)
        .withColumn("usual", when(is_active_day, col("records")))
        .withColumn("usual", when(training_count > cap, cap).otherwise(training_count))
        .withColumn("expected", greatest(baseline, lit(MIN_EXPECTED_COUNT)))
        .withColumn("variance", expected * greatest(dispersion, lit(1.0)))
    )


def _signed_deviance(count: Column, expected: Column, variance: Column) -> Column:
    """Return the signed deviance, which is approximately standard normal even for small counts."""
    deviance = 2 * (zeroifnull(count * log(count / expected)) - count + expected)
    return signum(count - expected) * sqrt(F.abs(deviance) * expected / variance)


def _with_calendar(hourly_counts: DataFrame) -> DataFrame:
    return hourly_counts.withColumns(
        {"weekday": weekday("hour_start"), "hour": F.hour("hour_start")}
    )


def _seasonal_baseline(count_col: str) -> Column:
    """Return the partition's hour-of-day mean scaled by weekday, or null if it has no traffic."""

    def mean_by(*group_cols: str) -> Column:
        return avg(count_col).over(Window.partitionBy(PARTITION, *group_cols))

    return try_divide(mean_by("hour") * mean_by("weekday"), mean_by())
