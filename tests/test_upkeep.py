"""Tests for table deletes, compaction, repair and resizing, and for flush batch backfills."""

from __future__ import annotations

import re
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from tailrace import ConflictError, Folder, Store, insert, restore_records, scan
from tailrace.functions.positions import collect_cursor
from tailrace.operators import flushes
from tailrace.operators.flushes import BatchArchive, FlushTrigger
from tailrace.operators.maintenance import (
    compact_files,
    describe_files,
    drop_superseded,
    delete_keys,
    trim,
)
from tailrace.operators.repairs import recover_buffers, repair, resubmit_quarantine
from tailrace.operators.resize import rebuild, translate_cursors
from tailrace.operators.versions import get_latest_records
from tailrace.sources.dataset import SCHEMAS
from tailrace.sources.segments import SEGMENT, SegmentRange
from tests.support import (
    NOTES_STRUCTURE,
    bag,
    make_df,
    inject_before_next_commit,
    make_notes_df,
    plan,
    values,
)


@pytest.fixture
def filled(spark, notes):
    """Return a table with 30 records from 3 inserts: 12, 12 and 6 in partitions 0, 1 and 2."""
    for start in (0, 10, 20):
        insert(notes, make_notes_df(spark, range(start, start + 10)), order_by=["seq"])
    return notes


def seqs_on_disk(table) -> list[int]:
    files = Path(table.folder.path).rglob("*.parquet")
    return sorted(
        seq for file in files for seq in pq.ParquetFile(file).read()["seq"].to_pylist()
    )


def test_trim_preserves_positions_and_replaces_only_affected_segments(filled):
    safe_offsets = {0: 5, 1: -1, 2: 99}
    unread_rows = bag(scan(filled.read(), safe_offsets))
    result = trim(filled, safe_offsets)
    assert bag(filled.read()) == unread_rows
    assert result.removed == {0: 6, 1: 0, 2: 6}
    assert result.replaced == [
        SegmentRange("insert", 0, 1, 2),
        SegmentRange("insert", 2, 1, 3),
    ]
    assert trim(filled, safe_offsets).replaced == []


def test_offsets_are_not_reused_after_everything_is_deleted(spark, filled):
    filled.discard(trim(filled, filled.snapshot().end).replaced)
    assert filled.read().isEmpty()
    insert(filled, make_notes_df(spark, [30]))
    assert values(filled.read(), "record_offset") == [12]


def test_discard_purges_deleted_keys_from_disk(either, filled):
    table = Store(either, filled.folder.parent).table("notes")
    old_snapshot = filled.snapshot()
    expected = bag(old_snapshot.read().filter("id <> 3"))
    result = delete_keys(
        table, make_df(either, [("3",), ("3",), (" 4",)], "record_key string")
    )
    assert bag(filled.read()) == expected
    assert old_snapshot.read().count() == 30

    unowned_paths = table.discard(result.replaced)
    assert len(unowned_paths) == 3 and all(
        Path(path).exists() for path in unowned_paths
    )
    assert filled.discard(result.replaced) == []
    assert seqs_on_disk(filled) == [seq for seq in range(30) if seq % 5 != 3]


def test_live_segments_cannot_be_discarded(filled):
    trim(filled, {0: 0})
    live_segments = (
        filled.snapshot().read_segments().select(*SEGMENT).distinct().collect()
    )
    assert len(live_segments) == 9
    for commit_number, kind, partition_code in live_segments:
        with pytest.raises(ValueError, match="still part of the table"):
            filled.discard(
                [SegmentRange(kind, partition_code, commit_number, commit_number)]
            )


def test_key_compaction_drops_only_consumed_superseded_records(filled):
    consumed_offsets = {0: 99, 1: 3}
    unread_rows = bag(scan(filled.read(), consumed_offsets))
    assert drop_superseded(filled, consumed_offsets).removed == {0: 10, 1: 4, 2: 0}
    assert values(filled.read().filter("partition_code = 0"), "seq") == [25, 28]
    assert bag(scan(filled.read(), consumed_offsets)) == unread_rows
    assert drop_superseded(filled, consumed_offsets).replaced == []


def test_compaction_sizes_files_by_row_count_across_offset_gaps(spark, filled):
    delete_keys(filled, make_df(spark, [("3",)], "record_key string"))
    expected = bag(filled.read())
    compact_files(filled, 5)
    assert bag(filled.read()) == expected
    files_df = describe_files(filled).drop("file_path")
    assert sorted(bag(files_df)) == [
        (0, 0, 5, 0, 8),
        (0, 1, 1, 10, 10),
        (1, 0, 5, 0, 4),
        (1, 1, 5, 5, 9),
        (1, 2, 2, 10, 11),
        (2, 0, 5, 0, 4),
        (2, 1, 1, 5, 5),
    ]


def file_record_counts(table) -> list[int]:
    return [file.records for file in sorted(describe_files(table).collect())]


def test_repeated_compaction_skips_full_files(spark, filled):
    compact_files(filled, 5)
    assert compact_files(filled, 5).replaced == []
    full_files = set(values(describe_files(filled).filter("records = 5"), "file_path"))
    for seqs in ([30, 32], [35]):
        insert(filled, make_notes_df(spark, seqs))
    compact_files(filled, 5)
    assert file_record_counts(filled) == [5, 5, 4] + [5, 5, 2] + [5, 2]
    assert full_files < set(values(describe_files(filled), "file_path"))


@pytest.mark.parametrize(
    ("inserts", "rows_per_file", "sizes"),
    [
        ([85, 85], 10, [10] * 17),
        ([12], 6, [10, 2]),
        ([11], 0, [10, 1]),
        ([20, 3], 10, [10, 10, 3]),
    ],
)
def test_compaction_uses_actual_file_row_counts(
    spark, notes, inserts, rows_per_file, sizes
):
    for count in inserts:
        insert(
            notes,
            make_notes_df(spark, range(0, 5 * count, 5)),
            rows_per_file=rows_per_file,
        )
    compact_files(notes, 10)
    assert file_record_counts(notes) == sizes


def test_rewrites_of_middle_first_and_last_segments_are_cumulative(spark, notes):
    keys = [0, 3, 6, 3, 9, 12]
    for seq, key in enumerate(keys):
        insert(notes, make_df(spark, [(seq, key, "")], NOTES_STRUCTURE.columns))
    for key in (3, 12, 6, 0):
        notes.discard(
            delete_keys(
                notes, make_df(spark, [(str(key),)], "record_key string")
            ).replaced
        )
        keys = [other for other in keys if other != key]
        assert values(notes.read(), "id") == sorted(keys)


def test_rewrite_preserves_concurrent_insert(spark, store, filled, monkeypatch):
    other_handle = Store(spark, store.root).table("notes")
    inject_before_next_commit(
        filled,
        monkeypatch,
        lambda: insert(other_handle, make_notes_df(spark, range(30, 35))),
    )
    compact_files(filled, 100)
    assert values(filled.read(), "seq") == list(range(35))
    assert filled.snapshot().next_offsets == {0: 14, 1: 14, 2: 7}


def test_rewrite_raises_on_conflict_with_concurrent_rewrite(
    spark, store, filled, monkeypatch
):
    other_handle = Store(spark, store.root).table("notes")
    inject_before_next_commit(filled, monkeypatch, lambda: trim(other_handle, {2: 99}))
    with pytest.raises(ConflictError):
        compact_files(filled, 100)
    assert filled.read().count() == 24


def test_repair_supersedes_record_in_wrong_partition_and_is_idempotent(
    spark, store, filled, folder
):
    mirror = store.declare("mirror", NOTES_STRUCTURE)
    existing_rows = [
        ("0", 2, 500, 1, 0, "misplaced"),
        ("1", 1, 0, 26, 1, "note 26"),
        ("9", 0, 0, 9, 9, "foreign"),
    ]
    restore_records(
        mirror, make_df(spark, existing_rows, NOTES_STRUCTURE.record_schema)
    )
    appended_df = repair(mirror, filled.read(), folder / "first")
    reasons = {"0": "stale", "2": "absent", "3": "absent", "4": "absent"}
    assert dict(appended_df.select("record_key", "reason").collect()) == reasons
    assert values(get_latest_records(mirror.read()), "seq") == [9, 25, 26, 27, 28, 29]
    assert bag(existing_rows) <= bag(mirror.read())
    assert repair(mirror, filled.read(), folder / "second").isEmpty()


def test_recovery_uses_latest_row_across_snapshots_and_is_idempotent(
    spark, filled, folder
):
    buffers_df = make_df(
        spark,
        [
            (1, 0, 7, 40, 1, "only in an old snapshot"),
            (1, 1, 7, 41, 1, "outdated"),
            (2, 0, 7, 41, 1, "latest"),
            (2, 1, 7, 41, None, "without a key"),
            (2, 2, 7, 3, 3, "stored already"),
            (2, 3, 7, None, 1, "without an id"),
        ],
        "snapshot_id bigint, slot int, writer_id bigint, seq bigint, id bigint, note string",
    )
    recovered_df = recover_buffers(filled, buffers_df, "seq", folder / "first")
    assert values(recovered_df, "note") == ["latest", "only in an old snapshot"]
    assert values(filled.read_quarantine(), "_refusal") == ["null_id", "null_key"]
    assert recover_buffers(filled, buffers_df, "seq", folder / "second").isEmpty()


def test_quarantined_row_is_inserted_once_after_correction(spark, notes):
    def fix_keys_up_to(last_seq: int):
        return lambda df: df.withColumn("id", when(col("seq") <= last_seq, col("seq")))

    assert resubmit_quarantine(notes, fix_keys_up_to(9)).inserted == 0
    insert(
        notes,
        make_df(
            spark,
            [(0, None, "a"), (1, None, "b"), (2, 2, "c")],
            NOTES_STRUCTURE.columns,
        ),
    )
    for last_seq, stored, quarantined in [
        (0, [0, 2], [1]),
        (9, [0, 1, 2], []),
        (9, [0, 1, 2], []),
    ]:
        resubmit_quarantine(notes, fix_keys_up_to(last_seq))
        assert values(notes.read(), "seq") == stored
        assert values(notes.read_quarantine(), "seq") == quarantined


def test_translated_cursor_covers_unread_records_and_counts_rereads(
    spark, store, filled
):
    old_cursor = {0: 7, 1: 2, 2: 99}
    rebuild(filled, store, "rebuilt", 2)
    rebuilt = rebuild(filled, store, "rebuilt", 2)
    offsets_df = make_df(
        spark, old_cursor.items(), "partition_code int, start_offset bigint"
    )
    translated_df = translate_cursors(
        rebuilt, offsets_df.withColumn("reader", lit("r"))
    )
    unread_seqs = set(values(scan(filled.read(), old_cursor), "seq"))
    scanned_seqs = values(scan(rebuilt.read(), collect_cursor(translated_df)), "seq")
    assert unread_seqs <= set(scanned_seqs)
    assert (
        len(scanned_seqs) - len(unread_seqs) == sum(values(translated_df, "reread")) > 0
    )


def test_count_flushes_do_not_reset_timer_and_batches_are_individually_readable(
    either, tmp_path
):
    opened_at = datetime(2025, 3, 9, 1, 59, 59)
    arrival_ms = [-5, 0, 999, 1_000, 1_000, 5_500]
    arrivals = [
        (n, 1, opened_at + timedelta(milliseconds=ms))
        for n, ms in enumerate(arrival_ms)
    ]
    invalid_arrivals = [(6, 2, opened_at), (7, 3, opened_at), (8, 4, opened_at)]
    writers = [
        (1, opened_at, None, 2, 1_000),
        (2, opened_at, None, 0, 1),
        (3, opened_at, None, None, -1),
    ]
    archive = BatchArchive(Folder(either, tmp_path))
    archive.backfill(
        make_df(
            either,
            arrivals + invalid_arrivals,
            "arrival_id bigint, writer_id bigint, arrived_at timestamp_ntz",
        ),
        make_df(either, writers, SCHEMAS["writers"]),
        FlushTrigger.COUNT | FlushTrigger.TIME,
    )
    expected_flushes = [
        (0, 1, "count"),
        (1, 1, "time"),
        (2, 2, "count"),
        (3, 6, "time"),
    ]
    assert bag(archive.summary().select("batch_no", "tick", "reason")) == bag(
        expected_flushes
    )
    batches = [
        values(archive.read_batch(1, batch_no), "arrival_id") for batch_no in range(5)
    ]
    assert batches == [[0, 1], [2], [3, 4], [5], []]
    reasons = ["bad_flush_count", "bad_flush_interval", "unknown_writer"]
    assert values(archive.read_quarantine(), "_refusal") == reasons


def test_backfill_is_retryable_and_read_batch_prunes_partitions(
    spark, folder, monkeypatch
):
    opened_at = datetime(2025, 3, 3)
    schema = "arrival_id bigint, writer_id bigint, arrived_at timestamp_ntz"
    arrivals_df = make_df(spark, [(n, n, opened_at) for n in range(20)], schema)
    writers_df = make_df(
        spark, [(n, opened_at, None, 1, 1) for n in range(19)], SCHEMAS["writers"]
    )
    archive = BatchArchive(folder)
    monkeypatch.setattr(flushes, "_shelf", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        archive.backfill(arrivals_df, writers_df, FlushTrigger.TIME)
    monkeypatch.undo()
    for _ in range(2):
        archive.backfill(arrivals_df, writers_df, FlushTrigger.TIME)
    assert (archive.summary().count(), archive.read_quarantine().count()) == (19, 1)
    assert re.search(
        r"PartitionFilters: .*shelf#\d+ = \d", plan(archive.read_batch(3, 1))
    )
