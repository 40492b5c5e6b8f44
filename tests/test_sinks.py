"""Tests for streaming sinks: flush triggers, replay after failure and routing between tables."""

from __future__ import annotations

import time
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from tailrace import (
    Dataset,
    DistinctSink,
    Feed,
    LiveFlush,
    Sink,
    UnknownTableError,
    insert,
    replicate,
)
from tailrace.jobs.sinking import stream_sink
from tailrace.operators.flushes import DEFAULT_FLUSH_COUNT, DEFAULT_FLUSH_MS
from tailrace.operators.maintenance import describe_files
from tailrace.session import BATCH_BYTES_SETTING
from tailrace.sources.dataset import SCHEMAS
from tailrace.streaming.live_flush import FLUSH_COLUMNS
from tailrace.streaming.loader import BatchLoader
from tailrace.streaming.routing import (
    DailyArchive,
    FanOut,
    Route,
    publish_bootstrap_snapshot,
)
from tailrace.streaming.runs import (
    crash_at,
    drain,
    drain_until_failure,
    run_one_batch,
    stopping,
)
from tests.expectations import assert_source_order_kept
from tests.support import (
    NOTE_COLUMNS,
    NOTES_STRUCTURE,
    RecordingConsumer,
    assert_valid_partitions_and_offsets,
    bag,
    make_df,
    make_notes_df,
    rows_scanned,
    values,
    wait_for,
    with_settings,
)

ONE_HOUR_MS = 3_600_000


@pytest.fixture
def source(folder):
    return Feed(folder / "source", NOTE_COLUMNS)


@pytest.fixture
def send(spark, source):
    return lambda seqs: source.write(
        make_notes_df(spark, seqs), len(source.batch_numbers())
    )


@pytest.fixture
def sink(store, notes, folder):
    def make_sink(
        *settings, columns=NOTE_COLUMNS.names, name="sink", sink_cls=Sink, **hooks
    ):
        options = {"checkpoint": folder / name, "order_by": ["seq"], **hooks}
        return sink_cls(store, "notes", columns, *settings, **options)

    return make_sink


def test_default_flush_settings():
    assert (DEFAULT_FLUSH_COUNT, DEFAULT_FLUSH_MS) == (50_000, 30_000)


def test_rejects_invalid_settings_before_writing(store, notes, sink, source, folder):
    for settings in [(0, 1_000), (-1, 1_000), (10, 0)]:
        with pytest.raises(ValueError, match="flush_"):
            sink(*settings)
    with pytest.raises(ValueError, match="unknown insert columns"):
        sink(columns=["id", "colour"])
    with pytest.raises(ValueError, match="stream lacks"):
        sink().drain(source.read_stream().drop("note"))
    with pytest.raises(UnknownTableError):
        Sink(store, "missing", ["id"], checkpoint=folder)
    assert notes.snapshot().number == 0


def test_drain_writes_full_batches_and_final_partial_batch(notes, sink, source, send):
    send(range(0, 35, 5))
    sink(3, ONE_HOUR_MS).drain(source.read_stream())
    assert values(describe_files(notes), "records") == [1, 3, 3]


def test_timer_flushes_partial_batches_and_skips_empty_batches(
    notes, sink, source, send
):
    with stopping(sink(1_000, 100).start(source.read_stream())) as query:
        send([])
        send(range(3))
        wait_for(lambda: notes.snapshot().number)
        send([])
        query.processAllAvailable()
    assert values(notes.read(), "seq") == [0, 1, 2]
    assert notes.snapshot().number == 1


@pytest.mark.parametrize("published", [False, True])
def test_writes_exactly_once_despite_crash_before_or_after_publish(
    spark, notes, sink, source, send, published
):
    source.write(
        make_df(spark, [(0, 1, "a"), (0, 1, "a"), (1, None, "b")], NOTE_COLUMNS), 0
    )
    failing_sink = sink() if published else sink(before_publish=partial(crash_at, 0))
    drain_until_failure(
        source.read_stream(), failing_sink.write, failing_sink.checkpoint, 0
    )
    assert list(Path(notes.folder.path).rglob("*.parquet"))
    assert notes.read().count() == 2 * published
    assert not (failing_sink.checkpoint / "commits" / "0").exists()

    send([2, 3])
    sink().drain(source.read_stream())
    assert values(notes.read(), "seq") == [0, 0, 2, 3]
    assert values(notes.read_quarantine(), "seq") == [1]
    assert_valid_partitions_and_offsets(notes.read().collect())


def test_fault_injection_does_not_mask_real_failure(source, send, folder):
    send([1])
    with pytest.raises(StreamingQueryException, match="the consumer failed"):
        drain_until_failure(
            source.read_stream(), RecordingConsumer(fail_at=0), folder / "drill", 0
        )


def test_new_checkpoint_is_treated_as_new_writer(notes, sink, source, send):
    send([1])
    for name in ("first", "first", "second"):
        sink(name=name).drain(source.read_stream())
    assert values(notes.read(), "seq") == [1, 1]


@pytest.mark.parametrize(
    "files", [0, 1, 3], ids=["single file", "folder of one", "three files"]
)
def test_stream_in_steps_resumes_using_only_checkpoint(
    spark, awkward_dir, folder, files
):
    dataset, consumer = Dataset(spark, awkward_dir), RecordingConsumer()
    inbound_df = dataset.rows("inbound_readings")
    copy_path = f"{folder}/data/inbound_readings.parquet"
    if files:
        inbound_df.repartition(files).write.parquet(copy_path)
        dataset = Dataset(spark, folder / "data")

    def restart(run_query):
        run_query(
            dataset.stream_in_steps("inbound_readings", 3, folder / "query"),
            consumer,
            folder / "query",
        )

    restart(run_one_batch)
    assert len(consumer.batches) == 1
    restart(drain)
    restart(run_one_batch)
    assert len(consumer.batches) == 3
    if files:
        inbound_df.limit(5).write.mode("append").parquet(copy_path)
        restart(drain)
    assert sum(map(bag, consumer.batches.values()), bag([])) == bag(
        dataset.rows("inbound_readings")
    )


@pytest.mark.parametrize("files", [2, 5])
def test_backlog_is_read_once_in_bounded_batches(spark, notes, sink, folder, files):
    df = make_notes_df(spark, range(10 * files)).coalesce(1)
    df.write.option("maxRecordsPerFile", 10).parquet(f"{folder}/data/backlog.parquet")
    small_batch_session = with_settings(spark, {BATCH_BYTES_SETTING: "1"})
    backlog_df = Dataset(small_batch_session, folder / "data").stream(
        "backlog", NOTE_COLUMNS
    )
    with stopping(sink(100, 10).start(backlog_df)) as query:
        query.processAllAvailable()
    assert [n for progress in query.recentProgress if (n := progress.numInputRows)] == [
        10
    ] * files
    assert notes.read().count() == 10 * files


def test_default_sink_limits_batch_size_to_flush_count(spark, folder):
    overrides = {"arrival_id": col("id"), "device_id": lit(7)}
    schema = StructType.fromDDL(SCHEMAS["inbound_readings"])
    columns = (
        overrides.get(c.name, lit(None)).cast(c.dataType).alias(c.name) for c in schema
    )
    (folder / "inbound_readings.parquet").save(
        spark.range(DEFAULT_FLUSH_COUNT + 9).select(*columns)
    )
    batch_sizes_df = (
        stream_sink(spark, folder.path).groupBy("_metadata.file_path").count()
    )
    assert values(batch_sizes_df, "count") == [9, DEFAULT_FLUSH_COUNT]


def test_distinct_sink_scans_stored_payloads_only_for_candidate_duplicates(
    spark, notes, sink
):
    distinct_sink = sink(sink_cls=DistinctSink)
    for batch_id, seqs in enumerate([range(20), range(20, 40), []]):
        distinct_sink.write(make_notes_df(spark, seqs), batch_id)
    with rows_scanned(spark, "note") as scans:
        assert distinct_sink.write(make_notes_df(spark, [22]), 3).inserted == 0
    assert sum(scans) == len([22, 27, 32, 37])


def test_distinct_sink_deduplicates_within_and_across_batches(
    spark, notes, sink, source, send
):
    insert(notes, make_df(spark, [(0, 0, "note 0"), (None, 1, None)], NOTE_COLUMNS))
    source.write(
        make_df(
            spark, [(None, 1, None), (0, 0, "Note 0"), (9, None, "")] * 2, NOTE_COLUMNS
        ),
        0,
    )
    for seqs in ([0, 1, 1], [1, 2]):
        send(seqs)
        sink(sink_cls=DistinctSink).drain(source.read_stream())
    assert notes.read_quarantine().count() == 2
    sink(sink_cls=DistinctSink, name="again").drain(source.read_stream())
    expected = [None, "Note 0", "note 0", "note 1", "note 2"]
    assert bag(notes.read().select("note")) == bag(zip(expected))


def test_live_flush_runs_no_job_while_idle(spark, notes, sink, source, send):
    tracker = spark.sparkContext.statusTracker()
    with LiveFlush(
        sink(), source.read_stream(), "id", flush_count=3, flush_ms=50
    ) as live_flush:
        send([0, 5, 10, 15, 1])
        live_flush.wait_until_flushed()
        job_ids = tracker.getJobIdsForGroup(str(live_flush.query.runId))
        time.sleep(0.5)
        assert (
            job_ids
            and tracker.getJobIdsForGroup(str(live_flush.query.runId)) == job_ids
        )
    assert values(notes.read(), "seq") == [0, 1, 5, 10, 15]


def test_live_flush_flushes_on_close_without_waiting_for_timer(
    notes, sink, source, send
):
    send([0])
    with LiveFlush(
        sink(), source.read_stream(), "id", flush_count=3, flush_ms=ONE_HOUR_MS
    ):
        wait_for(lambda: notes.snapshot().number == 1)
        send([11, 20])
    assert values(notes.read(), "seq") == [0, 11, 20]


def test_live_flush_timer_fires_while_input_is_idle(notes, sink, source, send):
    notes.add_columns(StructType.fromDDL(FLUSH_COLUMNS))
    sink_with_reason = sink(columns=["seq", "id", "flush_reason"])
    with LiveFlush(
        sink_with_reason, source.read_stream(), "id", flush_count=2, flush_ms=500
    ) as live_flush:
        send([0, 5, 10])
        live_flush.wait_until_flushed()
        flushed_df = notes.read().select("seq", "flush_reason")
        assert bag(flushed_df) == bag([(0, "count"), (5, "count"), (10, "time")])


@pytest.mark.parametrize("published", [False, True])
def test_live_flush_recovers_partial_batch_after_crash(
    notes, sink, source, send, monkeypatch, published
):
    failing_sink = sink()
    original_write = failing_sink.write

    def fail_write(batch_df, flush_id):
        if published:
            original_write(batch_df, flush_id)
        raise RuntimeError("the sink failed")

    monkeypatch.setattr(failing_sink, "write", fail_write)
    send([0, 5, 10, 1])
    with (
        pytest.raises(StreamingQueryException, match="the sink failed"),
        LiveFlush(
            failing_sink, source.read_stream(), "id", 2, ONE_HOUR_MS
        ) as live_flush,
    ):
        live_flush.wait_until_flushed()
    send([6])
    with LiveFlush(sink(), source.read_stream(), "id", 2, 100) as live_flush:
        live_flush.wait_until_flushed()
    assert values(notes.read(), "seq") == [0, 1, 5, 6, 10]


def test_replication_is_incremental_and_can_be_chained(spark, store, notes, folder):
    def replicate_table(source: str, target: str, **options):
        return replicate(
            store,
            source,
            store,
            target,
            2,
            checkpoint=folder / target,
            fetch_size=4,
            **options,
        )

    insert(notes, make_notes_df(spark, range(15)), order_by=["seq"])
    assert replicate_table("notes", "replica", max_fetches=1).read().count() == 11
    insert(notes, make_notes_df(spark, range(15, 20)), order_by=["seq"])
    for table in (
        replicate_table("notes", "replica"),
        replicate_table("replica", "second"),
    ):
        records = table.read().collect()
        assert sorted(record.seq for record in records) == list(range(20))
        assert_valid_partitions_and_offsets(records)
        assert_source_order_kept(records)


def test_fan_out_replay_skips_tables_that_committed_the_batch(
    spark, store, notes, sink, folder
):
    odd_table = store.declare("odd", NOTES_STRUCTURE)
    routes = [
        Route(sink(), lit(True)),
        Route(
            Sink(store, "odd", ["id", "seq"], checkpoint=folder), expr("seq % 2 = 1")
        ),
    ]
    FanOut(routes[:1]).write(make_notes_df(spark, range(4)), 0)
    FanOut(routes).write(make_notes_df(spark, range(4)), 0)
    assert values(notes.read(), "seq") == [0, 1, 2, 3]
    assert values(odd_table.read(), "seq") == [1, 3]


def test_daily_archive_completes_partially_published_batch_and_accepts_late_records(
    spark, folder
):
    df = make_df(
        spark,
        [
            (0, datetime(2025, 3, 9, 23, 59)),
            (1, datetime(2025, 3, 10)),
            (2, None),
            (3, datetime(2025, 3, 9)),
        ],
        "seq int, at timestamp_ntz",
    )
    archive = DailyArchive(folder, df.schema, "at")
    archive.write(df.filter("seq = 0"), 0)
    archive.write(df.filter("seq < 3"), 0)
    archive.write(df.filter("seq = 3"), 1)
    expected_days = ["2025-03-09", "2025-03-10", "unknown", "2025-03-09"]
    assert bag(archive.read().select("seq", "folder_day")) == bag(
        enumerate(expected_days)
    )
    assert len(folder.names("folder_day=")) == 3


def test_bootstrap_snapshot_keeps_original_cursor(spark, notes, folder):
    insert(notes, make_notes_df(spark, range(10)), order_by=["seq"])
    records_df = notes.read().withColumn("gone", expr("nullif(seq = 3, false)"))
    publish_bootstrap_snapshot(records_df, {0: 2}, "gone", folder / "snapshot")
    snapshot = publish_bootstrap_snapshot(
        records_df, {0: 99, 1: 99}, "gone", folder / "snapshot"
    )
    assert (values(snapshot.rows, "seq"), snapshot.cursor) == ([5], {0: 2})


def test_loader_deduplicates_batches_and_records_rejection_reasons(
    spark, store, awkward_dir, folder
):
    def make_batches_df(*batches):
        rows = [
            (batch_id, table, datetime(2025, 3, 3), column_names, cells)
            for batch_id, table, column_names, cells in batches
        ]
        return make_df(spark, rows, SCHEMAS["insert_batches"])

    # The malformed values are synthetic, created for this test.
    mixed_batch = (
        1,
        "alarm_log",
        ["severity", "site"],
        [["07", "a"], ["7 ", "b"], ["7"], ["7", None]],
    )
    unknown_table_batch = (2, "Alarm_Log", ["site"], [["c"]])
    loader = BatchLoader(Dataset(spark, awkward_dir), store, folder / "loader")
    loader.write(make_batches_df(mixed_batch, mixed_batch, unknown_table_batch), 0)
    for _ in range(2):
        loader.write(
            make_batches_df(
                mixed_batch, unknown_table_batch, (3, "alarm_log", ["site"], [[""]])
            ),
            1,
        )

    alarms = store.table("alarm_log")
    assert bag(alarms.read().select("record_key", "severity")) == bag(
        [("a", 7), ("", None)]
    )
    expected_rejections = [
        (1, "malformed_severity"),
        (2, "ragged_row"),
        (3, "null_key"),
    ]
    assert bag(alarms.read_quarantine().select("row_no", "_refusal")) == bag(
        expected_rejections
    )
    assert values(loader.refused_batches.read(), "_refusal") == ["unknown_table"]
