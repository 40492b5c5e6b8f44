"""Query plan tests for scalability: predicate pushdown, column pruning and shuffle counts."""

from __future__ import annotations

import re

import pytest

from tailrace import insert, scan
from tailrace.jobs import discover_jobs
from tailrace.operators.exchange import by_key
from tailrace.sources.segments import SegmentRange, in_segments
from tailrace.streaming.runs import start, stopping
from tests.support import RecordingConsumer, make_notes_df, plan, values

# These jobs write nothing, so all their work appears in the returned DataFrame's plan.
READ_ONLY_JOBS = (
    "approx_delay_quantiles",
    "audit_key_placement",
    "audit_offset_gaps",
    "changes_since_cursor",
    "describe_table",
    "detect_load_anomalies",
    "find_resent_records",
    "forecast_partition_load",
    "lateness_profile",
    "partition_skew",
    "reader_lag",
    "reader_progress",
    "reconcile_mirror",
    "restore_cursors",
    "validate_cursors",
    "validate_insert_batches",
)


@pytest.fixture(scope="module")
def plan_of(skewed, data_root):
    jobs = discover_jobs()
    return lambda name: plan(jobs[name](skewed, str(data_root / "sf0.001")))


def count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "job", ["scan_partitions", "read_between_cursors", "scan_page"]
)
def test_cursor_filters_are_pushed_down_without_shuffle(plan_of, job):
    plan_text = plan_of(job)
    assert re.search(
        r"PushedFilters: .*EqualTo\(partition_code,\d+\),GreaterThan\(record_offset",
        plan_text,
    )
    assert count_shuffles(plan_text) == 0


@pytest.mark.parametrize(
    "job", ["scan_metadata", "describe_table", "reader_lag", "audit_offset_gaps"]
)
def test_position_reports_prune_payload_columns(plan_of, job):
    assert not re.search(r"ReadSchema: .*device_id", plan_of(job))


@pytest.mark.parametrize(
    "job", ["scan_metadata", "changes_since_cursor", "reconcile_mirror"]
)
def test_job_uses_single_shuffle_with_partial_aggregation(plan_of, job):
    plan_text = plan_of(job)
    assert count_shuffles(plan_text) == 1
    assert "partial_" in plan_text


@pytest.mark.parametrize("job", READ_ONLY_JOBS)
def test_job_avoids_cross_joins_and_python_udfs(plan_of, job):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan_of(job)
    )


def test_only_payloads_with_duplicate_hashes_are_shuffled(plan_of):
    plan_tree = plan_of("find_resent_records").split("\n\n")[0]
    assert (
        plan_tree.count("BroadcastHashJoin LeftSemi")
        == plan_tree.count("Scan parquet") / 2
    )


def test_group_by_reuses_key_partitioning(spark, notes):
    insert(notes, make_notes_df(spark, range(5)))
    assert count_shuffles(plan(by_key(notes.read()).groupBy("record_key").count())) == 1


def test_scan_prunes_partitions_by_segment_and_row_groups_by_cursor(spark, notes):
    insert(notes, make_notes_df(spark, range(5)))
    segment_filter = in_segments([SegmentRange("insert", 0, 1, 77)])
    plan_text = plan(
        scan(notes.snapshot().read_segments(), {0: 7}).where(segment_filter)
    )
    assert re.search(r"PartitionFilters: .*insert,1,77", plan_text)
    assert re.search(r"PushedFilters: .*GreaterThan\(record_offset,7\)", plan_text)


def test_read_skips_consumed_commits_and_unselected_partitions(spark, notes):
    for first_seq in (0, 5, 10):
        insert(
            notes,
            make_notes_df(spark, range(first_seq, first_seq + 5)),
            order_by=["seq"],
        )
    unread_df = notes.read({0: 3, 1: 2, 2: 1}, partitions=[1])
    assert re.search(r"PartitionFilters: .*_partition#\d+ = 1\)", plan(unread_df))
    assert {
        int(re.search(r"_commit=(\d+)", path)[1]) for path in unread_df.inputFiles()
    } == {2, 3}
    assert values(unread_df, "seq") == [9, 11, 14]


@pytest.mark.parametrize("partitions", [16, 100])
def test_files_before_cursor_are_skipped_using_statistics(spark, folder, partitions):
    """Each partition has one file of old records and one of new; one has no cursor entry."""
    records = spark.range(0, 200 * partitions, numPartitions=1).selectExpr(
        "int(id div 200) AS partition_code", "id % 200 AS record_offset"
    )
    records.write.option("maxRecordsPerFile", 100).parquet(f"{folder}/records")
    stream_df = spark.readStream.schema(records.schema).parquet(f"{folder}/records")
    unread_df = scan(stream_df, dict.fromkeys(set(range(partitions)) - {7}, 99))
    with stopping(
        start(unread_df, consumer := RecordingConsumer(), folder / "checkpoint")
    ) as query:
        query.awaitTermination()
    assert len(consumer.batches[0]) == 100 * (partitions + 1)
    assert query.lastProgress.numInputRows <= 100 * (partitions + 3)
