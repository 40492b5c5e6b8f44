"""Test that result tables are independent of record order, batch boundaries and replays."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from tailrace import Dataset, Folder
from tailrace.jobs import get_expected_sql
from tailrace.sources.dataset import ENVELOPE_COLUMNS
from tailrace.streaming import results
from tailrace.streaming.changes import ValueChanges
from tailrace.streaming.follow_ups import FollowUpJoin
from tailrace.streaming.rollups import (
    CurrentRows,
    HeavyHitters,
    HourlyTotals,
    KeyTotals,
    Sessions,
)
from tests.expectations import Tables
from tests.support import bag, make_df

READING_SCHEMA = "record_key string, taken_at timestamp_ntz, amount decimal(18,4)"


def deliver_shuffled_batches(consumer, records_df) -> None:
    """Deliver the records in three hash-assigned batches, replaying one of them."""
    bucket = pmod(xxhash64("partition_code", "record_offset"), lit(3))
    for batch_id in (0, 1, 1, 2):
        consumer(records_df.filter(bucket == batch_id), batch_id)


@pytest.mark.parametrize("small_table_bytes", [0, 2**30], ids=["deltas", "rewrites"])
@pytest.mark.parametrize(
    ("job", "source", "result"),
    [
        ("upsert_latest", "device_log", partial(CurrentRows, tombstone="retired")),
        ("stream_key_totals", "reading_log", KeyTotals),
        ("stream_hourly_totals", "reading_log", HourlyTotals),
        ("stream_sessions", "reading_log", partial(Sessions, gap_minutes=30)),
    ],
)
def test_out_of_order_merges_match_single_pass_result(
    spark, awkward_dir, folder, monkeypatch, job, source, result, small_table_bytes
):
    monkeypatch.setattr(results, "SMALL_TABLE_BYTES", small_table_bytes)
    records_df = Dataset(spark, awkward_dir).rows(source)
    deliver_shuffled_batches(result(folder, records_df.schema).merge, records_df)
    assert bag(result(folder, records_df.schema).read()) == bag(
        Tables(awkward_dir)(get_expected_sql(job))
    )
    assert any(name.endswith("delta") for name in folder.names()) == (
        small_table_bytes == 0
    )


def test_cleanup_removes_outdated_versions_of_current_run_only(spark, folder):
    reading_df = make_df(spark, [("a", None, Decimal(1))], READING_SCHEMA)
    KeyTotals(folder, reading_df.schema).merge(reading_df, 0)
    totals = KeyTotals(folder, reading_df.schema)
    for batch_id in range(1, 5):
        totals.merge(reading_df, batch_id)
    assert [int(name.split("-")[1]) for name in folder.names("batch-")] == [0, 3, 4]
    assert totals.read().first().amount_total == 5


def test_readings_with_null_timestamp_or_metric_are_quarantined_once(
    spark, awkward_dir, folder
):
    records_df = Dataset(spark, awkward_dir).rows("reading_log")
    totals = HourlyTotals(folder, records_df.schema)
    deliver_shuffled_batches(totals.merge, records_df)
    assert bag(totals.quarantine.read()) == bag(
        records_df.filter("taken_at IS NULL OR metric IS NULL")
    )


def test_late_reading_merges_two_sessions(spark, folder):
    start = datetime(2025, 3, 9, 1, 45)
    gap = timedelta(minutes=30)
    next_session_start = start + 3 * gap + timedelta(microseconds=1)
    initial_df = make_df(
        spark,
        [("a", ts, None) for ts in (start, start + 2 * gap, next_session_start)],
        READING_SCHEMA,
    )
    sessions = Sessions(folder, initial_df.schema, gap_minutes=30)
    sessions.merge(initial_df, 0)
    assert sessions.read().count() == 3
    sessions.merge(make_df(spark, [("a", start + gap, Decimal(2))], READING_SCHEMA), 1)
    assert bag(sessions.read()) == bag(
        [
            ("a", start, start + 2 * gap, 3, 2),
            ("a", next_session_start, next_session_start, 1, None),
        ]
    )


def test_detects_early_heavy_hitters_with_bounded_state(spark, folder):
    def make_keys_df(count: int, key_expr: str):
        return spark.range(count).selectExpr(f"{key_expr} AS record_key")

    batches = [
        make_keys_df(400, "if(id < 250, '', 'warm')"),
        *(make_keys_df(600, f"'{n}-' || id % 30") for n in range(3)),
    ]
    heavy_hitters = HeavyHitters(folder, batches[0].schema, share=0.1, counters=40)
    for batch_id, batch_df in enumerate(batches):
        heavy_hitters.merge(batch_df, batch_id)
        assert (
            spark.read.parquet(f"{folder}/{folder.names('batch-')[-1]}").count() <= 41
        )
    ((key, estimate, total),) = heavy_hitters.read().collect()
    assert (key, total) == ("", 2_200)
    assert 250 - total / 41 <= estimate < 250


@pytest.mark.parametrize(
    "arrival", ["int(is_cause)", "int(NOT is_cause)", "pmod(hash(record_offset), 2)"]
)
def test_join_result_is_independent_of_arrival_order(
    spark, awkward_dir, folder, arrival
):
    dataset = Dataset(spark, awkward_dir)
    faults_df = dataset.rows("reading_log").filter("status = 'fault'")
    join = FollowUpJoin(folder, timedelta(hours=6))
    events_df = join.interleave(
        dataset.rows("device_log"), "changed_at", faults_df, "taken_at"
    )
    for batch_id in (0, 1, 1):
        join.write(events_df.filter(expr(arrival) == batch_id), batch_id)
    expected = Tables(awkward_dir)(get_expected_sql("stream_join_tables"))
    assert bag(join.read()) == bag(expected)
    assert any(fault_count > 1 for *_, fault_count, _ in expected)


def test_change_detection_spans_fetches_and_is_idempotent(either, tmp_path):
    statuses = ["ok", None, "ok", "OK", None, None, "ok"]
    status_rows = [("a", 0, offset, status) for offset, status in enumerate(statuses)]
    records_df = make_df(
        either,
        [*status_rows, ("a", 1, 4, "warn")],
        f"{ENVELOPE_COLUMNS}, status string",
    )
    changes = ValueChanges(Folder(either, tmp_path), records_df.schema, "status")
    for batch_id in (0, 1, 1, 2, 3):
        changes.write(
            records_df.filter(expr("record_offset div 2") == batch_id), batch_id
        )
    assert bag(changes.read()) == bag(
        [("a", 0, 3, "OK", "ok", 2), ("a", 0, 6, "ok", "OK", 3)]
    )
