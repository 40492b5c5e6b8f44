"""Expected job results: reference SQL where available, otherwise property checks."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
from pyspark.sql import Row

from tests.support import assert_valid_partitions_and_offsets, bag

READING_SELECT_LIST = "reading_id, device_id, taken_at, metric, amount, status, note"

PROPERTY_CHECKS: dict[str, Callable[[list[Row], Tables], None]] = {}


class Tables:
    """A dataset's Parquet files, registered as DuckDB views."""

    def __init__(self, folder: Path):
        self._connection = duckdb.connect()
        for file in folder.glob("*.parquet"):
            self._connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")

    def __call__(self, sql: str) -> list[tuple]:
        return self._connection.execute(sql).fetchall()

    def assert_gives(self, sql: str, columns: list[str], rows: list[Row]) -> None:
        expected = self._connection.sql(sql)
        assert columns == expected.columns
        assert bag(rows) == bag(expected.fetchall())


def assert_expected_result(
    sql: str | None, job_name: str, columns: list[str], rows: list[Row], tables: Tables
) -> None:
    if sql:
        tables.assert_gives(sql, columns, rows)
    else:
        PROPERTY_CHECKS[job_name](rows, tables)


def describes(check: Callable) -> Callable:
    """Register `check` for the job of the same name."""
    PROPERTY_CHECKS[check.__name__] = check
    return check


def only(rows: list[Row], columns: str) -> Counter:
    return bag(tuple(row[name] for name in columns.split(", ")) for row in rows)


def key_counts(tables: Tables, table: str = "reading_log") -> dict[str, int]:
    return dict(tables(f"SELECT record_key, count(*) FROM {table} GROUP BY 1"))


def assert_valid_table(rows: list[Row], partition_count: int) -> None:
    assert_valid_partitions_and_offsets(rows)
    assert {row.partition_code for row in rows} <= set(range(partition_count))


def assert_source_order_kept(rows: list[Row]) -> None:
    last_offsets = {}
    for row in sorted(rows, key=lambda row: row.source_offset):
        assert (
            last_offsets.get((row.record_key, row.source_partition), -1)
            < row.record_offset
        )
        last_offsets[row.record_key, row.source_partition] = row.record_offset


@describes
def stream_sink(rows, tables):
    assert_valid_table(rows, 16)
    expected_sql = f"SELECT device_id::VARCHAR, {READING_SELECT_LIST} FROM inbound_readings WHERE device_id NOTNULL"
    assert only(rows, f"record_key, {READING_SELECT_LIST}") == bag(tables(expected_sql))


@describes
def concurrent_sinks(rows, tables):
    assert_valid_table(rows, 16)
    expected_sql = """SELECT abs(writer_id % 2), arrival_id, amount, device_id::VARCHAR
               FROM inbound_readings WHERE device_id NOTNULL"""
    assert only(rows, "sink_no, arrival_id, amount, record_key") == bag(
        tables(expected_sql)
    )


@describes
def batch_insert(rows, tables):
    assert_valid_table(rows, 8)
    stored = bag((row.record_key, *row[3:]) for row in rows)
    assert stored == bag(tables("SELECT l_orderkey::VARCHAR, * FROM lineitem"))


@describes
def copy_table(rows, tables):
    assert_valid_table(rows, 24)
    assert_source_order_kept(rows)
    copied = only(
        rows, f"record_key, source_partition, source_offset, {READING_SELECT_LIST}"
    )
    assert copied == bag(tables("FROM reading_log"))


@describes
def rekey_table(rows, tables):
    assert_valid_table(rows, 6)
    assert_source_order_kept(rows)
    expected_sql = """SELECT site, partition_code, record_offset, device_id, change_id
               FROM device_log WHERE site NOTNULL"""
    copied = only(
        rows, "record_key, source_partition, source_offset, device_id, change_id"
    )
    assert copied == bag(tables(expected_sql))


@describes
def repartition_by_key(rows, tables):
    expected_sql = """SELECT record_key, count(*), count(DISTINCT partition_code)
                    FROM reading_log GROUP BY 1"""
    assert only(rows, "record_key, records, source_partitions") == bag(
        tables(expected_sql)
    )
    keys_per_consumer = Counter(row.consumer for row in rows)
    assert set(keys_per_consumer) <= set(range(32))
    assert len(rows) < 1_000 or max(keys_per_consumer.values()) <= 2 * len(rows) / 32


@describes
def balance_keys(rows, tables):
    assert only(rows, "record_key, records") == bag(key_counts(tables).items())
    assert_balanced(rows, 32)


def assert_balanced(rows: list[Row], consumer_count: int) -> None:
    """Assert each consumer's load, less its smallest key, is at most min load + 5% of the mean."""
    sizes_by_consumer = {consumer: [] for consumer in range(consumer_count)}
    for row in rows:
        sizes_by_consumer[row.consumer].append(row.records)
    loads = [sum(key_sizes) for key_sizes in sizes_by_consumer.values()]
    for key_sizes in filter(None, sizes_by_consumer.values()):
        assert (
            sum(key_sizes) - min(key_sizes)
            <= min(loads) + 0.05 * sum(loads) / consumer_count
        )


@describes
def sample_keys(rows, tables):
    readings = key_counts(tables)
    devices = key_counts(tables, "device_log")
    counts = [
        (key, readings.get(key, 0), devices.get(key, 0)) for key in readings | devices
    ]
    assert only(rows, "record_key, reading_records, device_records") == bag(counts)
    for row in rows:
        assert row.copied_records == row.chosen * (
            row.reading_records + row.device_records
        )
    assert abs(sum(row.chosen for row in rows) - len(rows) / 10) <= 1.5 * math.sqrt(
        len(rows)
    )


@describes
def approx_hot_keys(rows, tables):
    counts = key_counts(tables)
    total = sum(counts.values())
    reported = Counter(row.record_key for row in rows)
    assert all(
        reported[key] == 1 for key, count in counts.items() if count >= total / 100
    )
    for row in rows:
        assert row.total == total
        assert counts[row.record_key] >= total / 200
        assert abs(row.estimated_records - counts[row.record_key]) <= total / 400


@describes
def approx_distinct_keys(rows, tables):
    daily_keys_sql = """SELECT taken_at::DATE, list(record_key)
                FROM reading_log WHERE taken_at NOTNULL GROUP BY 1"""
    daily_keys = dict(tables(daily_keys_sql))
    assert only(rows, "on_day, records") == bag(
        (day, len(keys)) for day, keys in daily_keys.items()
    )
    for row in rows:
        for estimate, days in ((row.day_keys, 1), (row.week_keys, 7)):
            exact = len(
                {
                    key
                    for lag in range(days)
                    for key in daily_keys.get(row.on_day - timedelta(lag), [])
                }
            )
            assert abs(estimate - exact) <= max(2, exact * 0.05)


@describes
def approx_delay_quantiles(rows, tables):
    delays_sql = """SELECT writer_id, list(epoch_us(arrived_at) - epoch_us(taken_at))
                   FROM inbound_readings WHERE taken_at NOTNULL GROUP BY 1"""
    delays_by_writer = dict(tables(delays_sql))
    expected = [
        (writer, len(delays), max(delays))
        for writer, delays in delays_by_writer.items()
    ]
    assert only(rows, "writer_id, row_count, max_micros") == bag(expected)
    for row in rows:
        delays = delays_by_writer[row.writer_id]
        assert row.p50_micros <= row.p95_micros <= row.p99_micros
        for quantile, estimate in (
            (0.5, row.p50_micros),
            (0.95, row.p95_micros),
            (0.99, row.p99_micros),
        ):
            assert estimate in delays
            assert (
                sum(delay < estimate for delay in delays) / len(delays)
                <= quantile + 0.005
            )
            assert (
                sum(delay <= estimate for delay in delays) / len(delays)
                >= quantile - 0.005
            )


def hourly_counts(tables: Tables) -> dict[tuple[int, datetime], int]:
    hourly_sql = """SELECT partition_code, date_trunc('hour', taken_at), count(*)
                 FROM reading_log WHERE taken_at NOTNULL GROUP BY 1, 2"""
    return defaultdict(
        int, {(code, hour): count for code, hour, count in tables(hourly_sql)}
    )


@describes
def forecast_partition_load(rows, tables):
    """Check that the holdout week's forecast does about as well as the mean of the prior weeks."""
    counts = hourly_counts(tables)
    start = datetime(2025, 3, 24)
    train_partitions = {
        code for code, hour in counts if start - timedelta(weeks=3) <= hour < start
    }
    keys = [
        (code, start + timedelta(hours=n))
        for code in train_partitions
        for n in range(168)
    ]
    assert only(rows, "partition_code, hour_start, actual") == bag(
        (*k, counts[k]) for k in keys
    )
    baseline = [
        sum(
            counts[row.partition_code, row.hour_start - timedelta(weeks=n)]
            for n in (1, 2, 3)
        )
        / 3
        for row in rows
    ]
    actual = [row.actual for row in rows]
    predicted = [row.predicted for row in rows]
    assert all(0 <= value < math.inf for value in predicted)
    assert math.dist(predicted, actual) <= 1.05 * math.dist(baseline, actual)
    assert abs(sum(predicted) - sum(baseline)) <= 0.25 * sum(baseline)


@describes
def detect_load_anomalies(rows, tables):
    """Check that every outage hour of a busy table is flagged, and few hours with traffic are."""
    counts = hourly_counts(tables)
    assert max(only(rows, "partition_code, hour_start").values(), default=1) == 1
    scored = [row for row in rows if row.score is not None]
    for row in scored:
        assert row.records == counts[row.partition_code, row.hour_start]
        assert row.kind == ("surge" if row.records > row.expected else "drought")
    invalid_timestamps_sql = """SELECT partition_code, count(*) FROM reading_log
                 WHERE taken_at ISNULL OR year(taken_at) NOT BETWEEN 2001 AND year(today())
                 GROUP BY partition_code, date_trunc('hour', taken_at)"""
    unscored = [row for row in rows if row.score is None]
    assert only(unscored, "partition_code, records") == bag(
        tables(invalid_timestamps_sql)
    )

    totals = Counter()
    for (_, hour), count in counts.items():
        totals[hour] += count
    week = timedelta(weeks=1)
    flagged_hours = {row.hour_start for row in scored}
    busy_hours = [
        hour + week
        for hour in totals
        if min(totals[hour], totals[hour + 2 * week]) > 100
    ]
    for hour in busy_hours:
        assert totals[hour] > 10 or hour in flagged_hours
    partition_count = len({code for code, _ in counts})
    assert (
        sum(totals[row.hour_start] > 0 for row in scored)
        <= 0.02 * partition_count * 28 * 24
    )


@describes
def deliver_in_key_order(rows, tables):
    expected_sql = """SELECT record_key, partition_code, record_offset, reading_id, lag(record_offset)
                       OVER (PARTITION BY record_key, partition_code ORDER BY record_offset)
                FROM reading_log"""
    delivered = only(
        rows, "record_key, partition_code, record_offset, reading_id, previous_offset"
    )
    assert delivered == bag(tables(expected_sql))
    assert_one_consumer_per_key(rows)
    counts = Counter(row.consumer for row in rows)
    positions = [
        (consumer, pos) for consumer, count in counts.items() for pos in range(count)
    ]
    assert only(rows, "consumer, delivery_no") == bag(positions)


def assert_one_consumer_per_key(rows: list[Row]) -> None:
    assert len(only(rows, "record_key, consumer")) == len(only(rows, "record_key"))
    assert {row.consumer for row in rows} <= set(range(32))
