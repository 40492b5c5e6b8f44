"""Tests that derived tables are unaffected by batch boundaries, replays and restarts."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tailrace import ConflictError, Dataset, Structure
from tailrace.jobs import get_expected_sql
from tailrace.streaming import views
from tailrace.streaming.reorder import ReorderBuffer
from tailrace.streaming.views import CurrentReadings, DailySiteReport, SiteView
from tests.expectations import Tables
from tests.support import bag, make_df

NOON = datetime(2025, 3, 3, 12)
ARRIVAL_SCHEMA = (
    "device_id long, reading_id long, arrived_at timestamp_ntz, arrival_id long, "
    "taken_at timestamp_ntz, amount decimal(18,4)"
)


def test_site_view_recovers_from_crash_between_table_writes(
    spark, awkward_dir, folder, monkeypatch
):
    dataset = Dataset(spark, awkward_dir)
    versions_df = dataset.rows("device_log")
    readings_df = dataset.rows("reading_log")

    def write_batch(batch_no: int):
        in_batch = pmod(xxhash64("record_offset"), lit(2)) == batch_no
        batch_df = SiteView.interleave(
            versions_df.filter(in_batch), readings_df.filter(in_batch)
        )
        view = SiteView(folder, batch_df.schema)
        view.write(batch_df, batch_no)
        return view.read()

    write_batch(0)
    monkeypatch.setattr(views.KeyedState, "merge", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        write_batch(1)
    monkeypatch.undo()
    expected = bag(Tables(awkward_dir)(get_expected_sql("maintain_site_view")))
    assert bag(write_batch(1)) == bag(write_batch(1)) == expected


def test_correction_retracts_reading_from_original_day(spark, folder):
    tomorrow = NOON + timedelta(days=1)
    correction = (7, 1, NOON, 6, tomorrow, None)
    stale_row = (7, 1, NOON, 4, NOON, 9)
    batches = [[(7, 1, NOON, 5, NOON, 3)], [correction, stale_row]]
    sites_df = make_df(spark, [(7, "mill")], "device_id long, site string")
    for batch_no in (0, 1, 1):
        arrivals_df = make_df(spark, batches[batch_no], ARRIVAL_SCHEMA)
        current = CurrentReadings(folder / "current", arrivals_df.schema)
        current.write(arrivals_df, batch_no)
        changes_df = current.changes.read_batch(batch_no)
        report = DailySiteReport(folder / "report", changes_df.schema, sites_df)
        report.write(changes_df, batch_no)
    assert bag(report.read()) == bag([(tomorrow.date(), "mill", 1, 1, None)])


def test_reorder_buffer_publishes_records_older_than_watermark(spark, store, folder):
    source_structure = Structure(
        StructType.fromDDL("id long, at timestamp_ntz"), "id", 1
    )
    batches = [[30, 0, 60], [0, -1, None], [61], [1, 200]]

    def reopen_buffer() -> ReorderBuffer:
        return ReorderBuffer(
            store, "timely", source_structure, "at", timedelta(hours=1), folder
        )

    def collect_event_minutes(table) -> list:
        rows = table.read().orderBy("record_offset").collect()
        return [row.at and (row.at - NOON) // timedelta(minutes=1) for row in rows]

    steps = [(0, []), (1, []), (2, [0, 0]), (2, [0, 0]), (3, [0, 0, 1, 30, 60, 61])]
    for batch_no, expected in steps:
        event_times = (
            None if n is None else NOON + timedelta(minutes=n)
            for n in batches[batch_no]
        )
        rows = [
            ("1", 0, 10 * batch_no + n, 1, event_time)
            for n, event_time in enumerate(event_times)
        ]
        reopen_buffer().write(
            batch_df := make_df(spark, rows, source_structure.record_schema), batch_no
        )
        assert collect_event_minutes(reopen_buffer().ordered) == expected
    for _ in range(2):
        reopen_buffer().finish()
    assert collect_event_minutes(reopen_buffer().ordered) == [*expected, 200]
    assert collect_event_minutes(reopen_buffer().aside) == [None, -1]
    with pytest.raises(ConflictError):
        reopen_buffer().write(batch_df, 4)
