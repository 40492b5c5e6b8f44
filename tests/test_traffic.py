"""Tests for forecasting and anomaly detection on traffic with known seasonality."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, col, explode, lit

from tailrace.operators.traffic import (
    forecast_week,
    count_by_hour,
    detect_load_anomalies,
    count_observed_hours,
    build_traffic_report,
)
from tests.support import bag, make_df, values

FIRST_DAY = date(2025, 3, 3)
START = datetime(2025, 3, 3)
HOURS = np.arange(28 * 24)
SEASONALITY = (1.2 + np.sin(HOURS / 24 * 2 * np.pi - np.pi / 2)) * np.where(
    HOURS // 24 % 7 < 5, 1, 0.5
)


def simulate_traffic(base_rates: list[float]) -> np.ndarray:
    return np.random.default_rng(5).poisson(np.outer(base_rates, SEASONALITY))


def records_from_counts(spark, counts: np.ndarray):
    rows = [
        (partition, START + timedelta(hours=hour), int(n))
        for (partition, hour), n in np.ndenumerate(counts)
    ]
    hourly_df = make_df(spark, rows, "partition_code int, at timestamp_ntz, n int")
    return hourly_df.withColumn("n", explode(array_repeat("n", col("n"))))


def collect_predictions(spark, counts: np.ndarray) -> np.ndarray:
    rows = forecast_week(
        records_from_counts(spark, counts), "at", FIRST_DAY, weeks=3
    ).collect()
    return np.array([row.predicted for row in sorted(rows)]).reshape(-1, 168)


def collect_anomalies(spark, counts: np.ndarray) -> dict:
    anomalies = detect_load_anomalies(
        count_by_hour(records_from_counts(spark, counts), "at", FIRST_DAY, 28)
    ).collect()
    hour = timedelta(hours=1)
    return {
        (r.partition_code, (r.hour_start - START) // hour): (r.kind, r.scope)
        for r in anomalies
    }


def test_forecast_beats_weekly_mean_without_data_leakage(spark):
    counts = simulate_traffic([3, 10, 30])
    predicted = collect_predictions(spark, counts)
    actual = counts[:, 504:].copy()
    weekly_mean = counts[:, :504].reshape(3, 3, 168).mean(axis=1)
    assert np.linalg.norm(predicted - actual) < np.linalg.norm(weekly_mean - actual)
    counts[:, 504:] = 0
    assert collect_predictions(spark, counts) == pytest.approx(predicted)


def test_forecast_preserves_weekly_peak_not_explained_by_daily_seasonality(spark):
    counts = simulate_traffic([5])
    counts[0, 150::168] += 500
    assert collect_predictions(spark, counts)[0, 150] > 450


def test_normal_traffic_is_not_flagged(spark):
    assert collect_anomalies(spark, simulate_traffic([2, 20, 60])) == {}


def test_spikes_and_drops_are_flagged_only_in_affected_hours(spark):
    counts = simulate_traffic([10, 10, 300])
    counts[0, 60] = 20_000
    counts[1, 226:230] = 0
    anomalies = collect_anomalies(spark, counts)
    assert anomalies.pop((0, 60))[0] == "surge"
    assert anomalies == {
        (1, hour): ("drought", "partition") for hour in range(226, 230)
    }


def test_outage_of_low_volume_partitions_is_flagged_at_table_scope(spark):
    counts = simulate_traffic([0.7] * 12)
    counts[:, 228] = 0
    anomalies = collect_anomalies(spark, counts)
    assert all(
        anomalies[partition, 228] == ("drought", "table") for partition in range(12)
    )


def test_hourly_counts_zero_fill_gaps_but_do_not_pad_partial_days(spark):
    timestamps = [START + timedelta(hours=hours) for hours in (2.5, 150, 921.5)]
    df = make_df(spark, zip([None, *timestamps]), "at timestamp_ntz")
    hourly_df = count_observed_hours(df.withColumn("partition_code", lit(0)), "at")
    assert values(hourly_df, "hour_start") == [
        START + timedelta(hours=n) for n in range(2, 922)
    ]
    assert sum(values(hourly_df, "records")) == 3


def test_long_outage_and_subsequent_spike_are_both_flagged(spark):
    counts = simulate_traffic([80, 120])
    outage_hours = range(14 * 24, 23 * 24)
    counts[:, outage_hours] = 0
    counts[1, 25 * 24] = 2_000
    report_df = build_traffic_report(records_from_counts(spark, counts), "at")
    expected = [
        (partition, hour, "drought") for partition in (0, 1) for hour in outage_hours
    ] + [(1, 600, "surge")]
    assert bag(report_df.select("partition_code", "hour_start", "kind")) == bag(
        (partition, START + timedelta(hours=hour), kind)
        for partition, hour, kind in expected
    )


def test_invalid_timestamps_are_reported_without_adding_empty_hours(spark):
    reset_time = datetime(2000, 1, 1)
    future_time = datetime(9000, 1, 1)
    df = make_df(
        spark,
        zip([None, reset_time, reset_time, START, future_time]),
        "at timestamp_ntz",
    )
    report_df = build_traffic_report(df.withColumn("partition_code", lit(0)), "at")
    assert bag(report_df.select("hour_start", "kind", "records")) == bag(
        [
            (None, "no_time", 1),
            (reset_time, "wrong_clock", 2),
            (future_time, "wrong_clock", 1),
        ]
    )
