"""Tests that a long commit history adds no cost to polling, incremental reads or maintenance."""

from __future__ import annotations

import re
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tailrace import Reader
from tailrace.operators.maintenance import compact_files, trim
from tests.support import NOTES_STRUCTURE, RecordingConsumer, make_arrow_table, values

COMMIT_COUNT = 100


@pytest.fixture
def aged(notes):
    """Populate partition 0 with one record per commit, bypassing Spark for speed."""
    for seq in range(COMMIT_COUNT):
        with notes.folder.draft() as draft:
            segment_dir = Path(draft.path, "_kind=insert", "_partition=0")
            segment_dir.mkdir(parents=True)
            arrow_table = make_arrow_table(
                [("0", 0, seq, seq, 0, None)], NOTES_STRUCTURE.record_schema
            )
            pq.write_table(arrow_table, segment_dir / "part-0.parquet")
            notes.commit(
                draft, notes.snapshot(), first_offsets={0: 0}, next_offsets={0: seq + 1}
            )
    return notes


def get_scanned_commits(df) -> set[int]:
    return {int(re.search(r"_commit=(\d+)", path)[1]) for path in df.inputFiles()}


def test_idle_reader_runs_no_spark_jobs(spark, store, aged, folder):
    consumer = RecordingConsumer()
    tracker = spark.sparkContext.statusTracker()
    with Reader(store, "notes", 1_000, folder / "reader").start(
        consumer, poll_ms=20
    ) as stream:
        stream.catch_up()
        job_ids = tracker.getJobIdsForGroup(str(stream.query.runId))
        time.sleep(1)
        assert job_ids and tracker.getJobIdsForGroup(str(stream.query.runId)) == job_ids
    assert consumer.seqs() == list(range(COMMIT_COUNT))


def test_read_lists_only_required_commits(aged):
    assert get_scanned_commits(aged.read({0: COMMIT_COUNT - 3})) == {
        COMMIT_COUNT - 1,
        COMMIT_COUNT,
    }
    assert get_scanned_commits(aged.read_range({0: 9}, {0: 11})) == {11, 12}


def test_maintenance_merges_replaced_ranges_and_prunes_replaced_commits(aged):
    assert len(trim(aged, {0: 39}).replaced) == 1
    assert len(compact_files(aged, 25).replaced) == 1
    snapshot = aged.snapshot()
    assert (len(snapshot.replaced), snapshot.kept_commits) == (1, [])
    assert get_scanned_commits(aged.read()) == {COMMIT_COUNT + 2}
    assert values(aged.read(), "seq") == list(range(40, COMMIT_COUNT))
