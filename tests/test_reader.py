"""Tests for tailing: fetch sizes, checkpoints, failures, cancellation and concurrent changes."""

from __future__ import annotations

import threading
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from tailrace import (
    ConflictError,
    Dataset,
    Reader,
    ReaderGroup,
    Store,
    UnknownTableError,
    deliver_by_key,
    follow_by_key,
    handover_cursor,
    insert,
    tail,
)
from tailrace.functions.positions import ENVELOPE
from tailrace.operators.maintenance import compact_files, trim
from tailrace.sources.bookmark import RETAINED_VERSIONS, Bookmark
from tailrace.streaming.runs import drain
from tests.support import (
    RecordingConsumer,
    bag,
    make_notes_df,
    rows_scanned,
    values,
    wait_for,
    with_settings,
)


@pytest.fixture
def append(spark, notes):
    return lambda seqs: insert(notes, make_notes_df(spark, seqs), order_by=["seq"])


@pytest.fixture
def reader(store, notes, folder):
    def make_reader(fetch_size=100, cursor=None, **options):
        return Reader(
            store, "notes", fetch_size, folder / "checkpoint", cursor, **options
        )

    return make_reader


def drain_and_collect_seqs(reader: Reader, **options) -> list[int]:
    consumer = RecordingConsumer()
    reader.drain(consumer, **options)
    return consumer.seqs()


def test_rejects_invalid_arguments_before_starting(store, reader, folder, awkward_dir):
    for source in (store, Dataset(store.spark, awkward_dir)):
        with pytest.raises(UnknownTableError):
            Reader(source, "missing", 10, folder)
        with pytest.raises(UnknownTableError):
            tail(source, "missing")
    with pytest.raises(ValueError, match="fetch_size"):
        reader(fetch_size=0)
    with pytest.raises(ValueError, match="no columns"):
        reader(columns=["missing"])


@pytest.mark.parametrize(("fetch_size", "fetches"), [(2, 6), (5, 3), (12, 1)])
def test_fetches_are_bounded_and_in_offset_order(append, reader, fetch_size, fetches):
    append(range(30))
    consumer = RecordingConsumer()
    reader(fetch_size).drain(consumer)
    assert list(consumer.batches) == list(range(fetches))
    assert consumer.seqs() == list(range(30))
    for batch_id, rows in consumer.batches.items():
        assert {row.record_offset // fetch_size for row in rows} == {batch_id}


def test_reads_large_exported_table_backlog_completely_and_in_order(
    spark, awkward_dir, folder
):
    dataset = Dataset(spark, awkward_dir)
    consumer = RecordingConsumer()
    Reader(dataset, "device_log", 10, folder).drain(consumer)
    assert len(consumer.batches) > 4
    assert sum(map(bag, consumer.batches.values()), bag([])) == bag(
        dataset.rows("device_log")
    )
    for partition_code in range(8):
        batch_offsets = [
            sorted(r.record_offset for r in rows if r.partition_code == partition_code)
            for rows in consumer.batches.values()
        ]
        assert max(map(len, batch_offsets)) <= 10
        assert sum(batch_offsets, []) == sorted(sum(batch_offsets, []))


@pytest.mark.parametrize(("fetches", "passes"), [(1, 1), (4, 2), (20, 2)])
def test_payload_scans_are_bounded_across_fetches_and_restarts(
    spark, data_root, folder, fetches, passes
):
    dataset = Dataset(spark, data_root / "sf0.001")
    consumer = RecordingConsumer()
    fetch_size = -(-dataset.table("reading_log").backlog({}) // fetches)
    with rows_scanned(spark, "note") as scans:
        for max_fetches in (1, None):
            Reader(dataset, "reading_log", fetch_size, folder).drain(
                consumer, max_fetches
            )
    assert len(consumer.batches) == fetches
    assert sum(scans) == passes * dataset.rows("reading_log").count()


def test_stored_table_payloads_are_scanned_once(spark, append, reader):
    for start in range(0, 20, 5):
        append(range(start, start + 5))
    with rows_scanned(spark, "note") as scans:
        assert drain_and_collect_seqs(reader(fetch_size=2)) == list(range(20))
    assert (len(scans), sum(scans)) == (4, 20)


def test_staged_backlog_is_not_reused_when_fetch_size_changes(
    spark, awkward_dir, folder
):
    dataset = Dataset(spark, awkward_dir)
    consumer = RecordingConsumer()
    for fetch_size, max_fetches in [(10, 1), (3, 1), (25, None)]:
        Reader(dataset, "device_log", fetch_size, folder).drain(consumer, max_fetches)
    assert sum(map(bag, consumer.batches.values()), bag([])) == bag(
        dataset.rows("device_log")
    )


def test_cursor_tracks_only_selected_partitions(append, reader):
    append(range(10))
    assert drain_and_collect_seqs(reader(1, {0: 99, 1: 1}, partitions=[1, 2, 7])) == [
        2,
        6,
        7,
        9,
    ]
    assert reader(partitions=[1, 2, 7]).cursor() == {1: 3, 2: 1}


def test_partition_rebalance_requires_all_fetches_to_finish(store, append, folder):
    def make_group(name, instances, cursor=None):
        return ReaderGroup(
            store, "notes", 2, folder / name, cursor, instances=instances
        )

    append(range(15))
    old_consumers = [RecordingConsumer(), RecordingConsumer()]
    new_consumers = [RecordingConsumer() for _ in range(4)]
    with pytest.raises(StreamingQueryException, match="the consumer failed"):
        make_group("two", 2).readers[1].drain(RecordingConsumer(fail_at=0))
    with pytest.raises(ConflictError, match="last fetch"):
        handover_cursor(folder / "two")
    with pytest.raises(ConflictError, match="dealt to 2"):
        make_group("two", 4)
    make_group("two", 2).drain(old_consumers, max_fetches=1)
    make_group("four", 4, handover_cursor(folder / "two")).drain(new_consumers)
    assert sorted(
        seq for consumer in old_consumers + new_consumers for seq in consumer.seqs()
    ) == list(range(15))


def test_inbox_files_are_sorted_when_source_is_unsorted(either, awkward_dir, folder):
    dataset = Dataset(either, awkward_dir)
    inboxes = deliver_by_key(dataset, "reading_log", 150, consumers=3, folder=folder)
    last_offsets, count = {}, 0
    for file in sorted(Path(inboxes.folder.path).rglob("*.parquet")):
        for record in pq.ParquetFile(file).read(ENVELOPE).to_pylist():
            key, partition_code, offset = record.values()
            assert last_offsets.get((key, partition_code), -1) < offset
            last_offsets[key, partition_code], count = offset, count + 1
    assert count == dataset.rows("reading_log").count()


def test_follow_by_key_delivers_appended_records(store, append, folder):
    tailing, inboxes = follow_by_key(store, "notes", 2, consumers=4, folder=folder)
    with tailing:
        for seqs in (range(10), range(10, 15)):
            append(seqs)
            tailing.catch_up()
    assert inboxes.batch_numbers() == [0, 1, 2]
    assert values(inboxes.read(), "seq") == list(range(15))
    assert inboxes.read().select("record_key", "consumer").distinct().count() == 5


def test_declared_table_without_data_file_is_empty(spark, awkward_dir, folder):
    assert (
        drain_and_collect_seqs(
            Reader(Dataset(spark, awkward_dir), "alarm_log", 10, folder)
        )
        == []
    )


def test_records_with_same_key_go_to_same_task(spark, store, append, folder):
    append(range(20))
    append(range(20, 40))
    session = with_settings(spark, {"spark.sql.adaptive.enabled": "false"})
    consumer = RecordingConsumer()
    Reader(
        Store(session, store.root), "notes", 100, folder / "checkpoint", by_key=True
    ).drain(
        lambda batch_df, batch_id: consumer(
            batch_df.withColumn("task", spark_partition_id()), batch_id
        )
    )
    assert len({(row.record_key, row.task) for row in consumer.batches[0]}) == 5
    assert len({row.task for row in consumer.batches[0]}) > 1


def test_checkpoint_overrides_initial_cursor(append, reader):
    append(range(5))
    assert drain_and_collect_seqs(reader(cursor={0: 0, 1: None, 2: 1, 9: 9})) == [
        1,
        3,
        4,
    ]
    assert reader().cursor() == {0: 1, 1: 1, 2: 1}
    append(range(5, 10))
    assert drain_and_collect_seqs(reader(cursor={0: 99})) == [5, 6, 8, 9]
    assert drain_and_collect_seqs(reader()) == []


def test_stopped_reader_resumes_with_different_fetch_size(append, reader):
    append(range(15))
    first_seqs = drain_and_collect_seqs(reader(fetch_size=2), max_fetches=1)
    assert len(first_seqs) == 6
    append(range(15, 20))
    assert sorted(first_seqs + drain_and_collect_seqs(reader(fetch_size=3))) == list(
        range(20)
    )


def test_shuffle_partition_count_can_change_between_runs(spark, store, append, folder):
    append(range(15))
    consumer = RecordingConsumer()
    for shuffle_partitions in ("1", "7", "2"):
        session = with_settings(
            spark, {"spark.sql.shuffle.partitions": shuffle_partitions}
        )
        restarted_reader = Reader(
            Store(session, store.root), "notes", 2, folder / "reader", by_key=True
        )
        restarted_reader.drain(consumer, max_fetches=1)
    assert consumer.seqs() == list(range(15))


def test_cancel_raises_live_reader_failure(append, reader):
    append(range(5))
    tailing = reader().start(RecordingConsumer(fail_at=0))
    wait_for(lambda: not tailing.query.isActive)
    with pytest.raises(StreamingQueryException, match="the consumer failed"):
        tailing.cancel()


def test_failed_fetch_is_replayed_with_same_records(append, reader):
    append(range(15))
    failing_consumer = RecordingConsumer(fail_at=1)
    consumer = RecordingConsumer()
    with pytest.raises(StreamingQueryException, match="the consumer failed"):
        reader(fetch_size=2).drain(failing_consumer)
    assert reader().cursor() == {0: 1, 1: 1, 2: 1}

    append(range(15, 20))
    reader(fetch_size=50).drain(consumer)
    assert bag(consumer.batches[1]) == bag(failing_consumer.batches[1])
    assert sorted(
        [row.seq for row in failing_consumer.batches[0]] + consumer.seqs()
    ) == list(range(20))


def test_live_reader_starts_empty_idles_without_jobs_and_cancels(spark, append, reader):
    consumer = RecordingConsumer()
    tracker = spark.sparkContext.statusTracker()
    with reader().start(consumer, poll_ms=50) as tailing:
        for end in (5, 10):
            append(range(end - 5, end))
            wait_for(lambda end=end: consumer.seqs() == list(range(end)))
        tailing.catch_up()
        time.sleep(0.2)
        job_ids = tracker.getJobIdsForGroup(str(tailing.query.runId))
        time.sleep(0.5)
        assert (
            job_ids and tracker.getJobIdsForGroup(str(tailing.query.runId)) == job_ids
        )
    assert not tailing.query.isActive
    assert tailing.query.exception() is None


def test_cancel_completes_in_flight_fetch_without_data_loss(append, reader):
    append(range(15))
    consumer = RecordingConsumer()
    fetch_started = threading.Event()

    def consume_with_delay(batch_df, batch_id):
        fetch_started.set()
        time.sleep(0.5)
        consumer(batch_df, batch_id)

    with reader(fetch_size=2).start(consume_with_delay):
        assert fetch_started.wait(60)
    assert list(consumer.batches) == [0]
    reader().drain(consumer)
    assert consumer.seqs() == list(range(15))


def test_new_partitions_are_read_from_earliest_offset(notes, append, reader):
    append(range(5))
    assert drain_and_collect_seqs(reader(cursor={4: 50})) == list(range(5))
    notes.add_partitions(5)
    append(range(5, 10))
    assert drain_and_collect_seqs(reader()) == list(range(5, 10))
    assert reader().cursor() == {0: 2, 1: 2, 2: 1, 3: 0, 4: 0}


def test_lagging_reader_resumes_after_compaction(notes, append, reader):
    append(range(5))
    assert drain_and_collect_seqs(reader()) == list(range(5))
    append(range(5, 10))
    notes.discard(compact_files(notes, 100).replaced)
    append(range(10, 15))
    assert drain_and_collect_seqs(reader()) == list(range(5, 15))


def test_live_reader_tolerates_unread_files_deleted_after_compaction(
    notes, append, reader
):
    consumer = RecordingConsumer()
    resume_event = threading.Event()

    def consume_and_block(batch_df, batch_id):
        consumer(batch_df, batch_id)
        resume_event.wait(60)

    append(range(5))
    with reader().start(consume_and_block) as tailing:
        wait_for(lambda: consumer.batches)
        append(range(5, 10))
        notes.discard(compact_files(notes, 100).replaced)
        resume_event.set()
        wait_for(lambda: len(consumer.seqs()) >= 10)
        append(range(10, 15))
        tailing.catch_up()
    assert consumer.seqs() == list(range(15))


def test_tail_keeps_initial_cursor_and_skips_rewrites(store, notes, append, folder):
    consumer = RecordingConsumer()

    def run_stream(cursor):
        drain(
            tail(store, "notes", cursor, checkpoint=folder / "stream"),
            consumer,
            folder / "stream",
        )

    append(range(5))
    run_stream({0: 0})
    append(range(5, 10))
    trim(notes, {0: 0, 1: 0})
    run_stream({1: 99})
    assert consumer.seqs() == list(range(1, 10))


def test_tail_fails_when_unread_files_are_discarded(store, notes, append, folder):
    def run_stream(name, consumer, **options):
        drain(
            tail(store, "notes", checkpoint=folder / name, **options),
            consumer,
            folder / name,
        )

    lagging = RecordingConsumer()
    caught_up = RecordingConsumer()
    other_partition = RecordingConsumer()
    late_starting = RecordingConsumer()
    append(range(5))
    run_stream("behind", lagging)
    run_stream("elsewhere", other_partition, partitions=[2])
    append([5, 6, 8, 9])
    run_stream("level", caught_up)
    notes.discard(compact_files(notes, 100).replaced)
    append([10, 12])
    with pytest.raises(StreamingQueryException, match="were discarded"):
        run_stream("behind", lagging)
    run_stream("level", caught_up)
    run_stream("elsewhere", other_partition, partitions=[2])
    run_stream("later", late_starting)
    assert (
        caught_up.seqs() == late_starting.seqs() == [0, 1, 2, 3, 4, 5, 6, 8, 9, 10, 12]
    )
    assert other_partition.seqs() == [2, 12]


def test_tail_fails_when_unread_rewritten_files_are_discarded(
    store, notes, append, folder
):
    append(range(10))
    trim(notes, {0: 0})
    stream_df = tail(store, "notes")
    notes.discard(trim(notes, {0: 1}).replaced)
    with pytest.raises(StreamingQueryException, match="were discarded"):
        drain(stream_df, RecordingConsumer(), folder / "stream")


def test_tail_reads_selected_partitions_after_rewrite(store, notes, append, folder):
    append(range(10))
    trim(notes, {1: 1})
    consumer = RecordingConsumer()
    drain(tail(store, "notes", partitions=[1]), consumer, folder / "stream")
    assert consumer.seqs() == [6, 9]


def test_tail_supports_stateful_aggregation_across_restart(store, append, folder):
    consumer = RecordingConsumer()
    for seqs in (range(5), [5, 10]):
        append(seqs)
        stream_df = tail(store, "notes", checkpoint=folder / "stream", by_key=True)
        update_writer = (
            stream_df.groupBy("record_key").count().writeStream.outputMode("update")
        )
        writer = update_writer.foreachBatch(consumer).trigger(availableNow=True)
        writer.start(checkpointLocation=f"{folder}/stream").awaitTermination()
    assert bag(consumer.batches[1]) == bag([("0", 3)])


@pytest.mark.parametrize("lead", [1, 2 * RETAINED_VERSIONS])
def test_two_readers_cannot_share_a_checkpoint(folder, lead):
    active_bookmark = Bookmark(folder)
    stale_bookmark = Bookmark(folder)
    for _ in range(lead):
        active_bookmark.save(cursor={0: 2})
    assert len(folder.names("version-")) <= RETAINED_VERSIONS
    with pytest.raises(ConflictError):
        stale_bookmark.save(cursor={0: 7})
    assert Bookmark(folder).progress.cursor == {0: 2}
