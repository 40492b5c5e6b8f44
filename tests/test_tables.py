"""Tests for table creation and inserts."""

from __future__ import annotations

import threading
import time
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import StructType

from tailrace import (
    ConflictError,
    Folder,
    Store,
    UnknownTableError,
    insert,
    restore_records,
)
from tailrace.operators import inserts
from tailrace.operators.catalog import describe_tables
from tailrace.operators.inserts import apply_column_lists
from tailrace.operators.maintenance import describe_files, trim
from tailrace.session import run_concurrently, new_scratch_path
from tests.support import (
    SAMPLE_NOTES,
    NOTE_COLUMNS,
    NOTES_STRUCTURE,
    assert_valid_partitions_and_offsets,
    bag,
    capture_return_values,
    make_df,
    inject_before_next_commit,
    make_notes_df,
    values,
)


def test_insert_assigns_keys_partitions_and_offsets(spark, notes):
    result = insert(notes, make_df(spark, SAMPLE_NOTES, NOTE_COLUMNS), order_by=["seq"])
    positions = [("3", 0, 0), ("1", 1, 0), ("3", 0, 1), ("6", 0, 2), ("-2", 1, 1)]
    assert bag(notes.read()) == bag(map(tuple.__add__, positions, SAMPLE_NOTES))
    assert (result.inserted, result.next_offsets) == (5, {0: 3, 1: 2})
    assert notes.structure.partition_count == 3


def test_split_insert_assigns_same_positions_as_single_insert(either, tmp_path):
    store = Store(either, tmp_path)
    single = store.declare("whole", NOTES_STRUCTURE)
    split = store.declare("halves", NOTES_STRUCTURE)
    insert(single, make_notes_df(either, range(200)), order_by=["seq"])
    insert(split, make_notes_df(either, range(70)), order_by=["seq"])
    second_result = insert(
        split, make_notes_df(either, range(70, 200)), order_by=["seq"]
    )
    assert bag(split.read()) == bag(single.read())
    assert values(split.read().filter(second_result.covers()), "seq") == list(
        range(70, 200)
    )


def test_omitted_columns_are_null_but_usable_as_sort_keys(spark, notes):
    insert(
        notes,
        make_df(spark, [(2, 3, "b"), (1, 3, "a")], NOTE_COLUMNS),
        ["note", "id"],
        order_by=["seq"],
    )
    assert bag(notes.read()) == bag(
        [("3", 0, 0, None, 3, "a"), ("3", 0, 1, None, 3, "b")]
    )


@pytest.mark.parametrize(
    "columns", [[], ["seq"], ["id", "id"], ["id", "Note"], ["id", "record_offset"]]
)
def test_invalid_column_list_raises_without_committing(spark, notes, columns):
    with pytest.raises(ValueError, match="insert columns"):
        insert(notes, make_notes_df(spark, range(3)), columns)
    assert notes.snapshot().number == 0


def test_null_keys_are_quarantined_once(spark, notes):
    assert notes.read_quarantine().isEmpty()
    df = make_df(spark, [(0, None, "lost"), (1, 4, "kept")], NOTE_COLUMNS)
    assert insert(notes, df, writer="load").quarantined == 1
    assert insert(notes, df, writer="load").inserted == 0
    assert values(notes.read(), "seq") == [1]
    assert bag(notes.read_quarantine()) == bag([(0, None, "lost", "null_key")])


def test_rows_from_invalid_writers_are_quarantined_with_values_and_reason(spark, notes):
    column_lists = [["note", "id"], None, ["id", None], ["id", "id"], ["seq"]]
    writers_df = make_df(
        spark, enumerate(column_lists), "writer_id bigint, insert_columns array<string>"
    )
    df = make_notes_df(spark, range(6)).withColumn("writer_id", col("seq"))
    insert(notes, apply_column_lists(df, writers_df, NOTES_STRUCTURE))
    assert bag(notes.read().select("seq", "id", "note")) == bag([(None, 0, "note 0")])
    reasons = [
        "no_columns",
        "unknown_column",
        "repeated_column",
        "key_omitted",
        "unknown_writer",
    ]
    quarantined_df = notes.read_quarantine().select("seq", "_refusal")
    assert bag(quarantined_df) == bag(enumerate(reasons, start=1))


def test_empty_insert_does_not_commit(spark, notes):
    insert(notes, make_notes_df(spark, []))
    assert notes.snapshot().number == 0
    assert notes.read().isEmpty()


def test_failed_insert_leaves_no_rows_or_data_files(spark, notes):
    failing_col = when(col("id") == 7, raise_error("bad row")).otherwise("fine")
    df = spark.range(20).withColumns({"seq": col("id"), "note": failing_col})
    with pytest.raises(PySparkException, match="bad row"):
        insert(notes, df)
    assert notes.read().isEmpty()
    assert not list(Path(notes.folder.path).rglob("*.parquet"))


@pytest.mark.parametrize(("rows", "files"), [(3, [3]), (4, [4]), (5, [4, 1])])
def test_files_roll_over_at_row_limit(spark, notes, rows, files):
    insert(notes, make_notes_df(spark, range(0, 5 * rows, 5)), rows_per_file=4)
    assert [
        file.records for file in describe_files(notes).orderBy("file_no").collect()
    ] == files


def test_insert_rebases_offsets_after_concurrent_commit(
    spark, store, notes, monkeypatch
):
    other_handle = Store(spark, store.root).table("notes")
    inject_before_next_commit(
        notes,
        monkeypatch,
        lambda: insert(other_handle, make_notes_df(spark, range(10))),
    )
    result = insert(notes, make_notes_df(spark, range(10, 30)))
    assert_valid_partitions_and_offsets(notes.read().collect())
    assert values(notes.read(), "seq") == list(range(30))
    assert values(notes.read().filter(result.covers()), "seq") == list(range(10, 30))


def test_insert_is_noop_when_its_retry_commits_first(spark, store, notes, monkeypatch):
    other_handle = Store(spark, store.root).table("notes")
    df = make_notes_df(spark, range(10))
    inject_before_next_commit(
        notes, monkeypatch, lambda: insert(other_handle, df, writer="load")
    )
    assert insert(notes, df, writer="load").inserted == 0
    assert values(notes.read(), "seq") == list(range(10))


def test_insert_repartitions_when_partitions_are_added_concurrently(
    spark, store, notes, monkeypatch
):
    other_handle = Store(spark, store.root).table("notes")
    inject_before_next_commit(
        notes, monkeypatch, lambda: other_handle.add_partitions(5)
    )
    insert(notes, make_notes_df(spark, range(5)))
    assert values(notes.read(), "partition_code") == [0, 1, 2, 3, 4]


def test_concurrent_writers_get_unique_positions_and_write_once(
    spark, store, notes, monkeypatch
):
    def write(writer_index: int):
        insert(
            Store(spark, store.root).table("notes"),
            make_notes_df(spark, range(writer_index, 40, 8)),
        )

    writes = capture_return_values(inserts, "write_insert", monkeypatch)
    run_concurrently(
        spark, *(partial(write, writer_index) for writer_index in range(8))
    )
    assert_valid_partitions_and_offsets(notes.read().collect())
    assert values(notes.read(), "seq") == list(range(40))
    assert len(writes) == 8


def test_slow_insert_is_not_starved_by_fast_writer(spark, store, notes):
    attempts, finished = [], threading.Event()

    def run_slow_writer():
        insert(
            notes,
            make_notes_df(spark, [1]),
            before_publish=lambda: attempts.append(time.sleep(2)),
        )
        finished.set()

    def run_fast_writer():
        while not finished.is_set() and len(attempts) < 3:
            insert(Store(spark, store.root).table("notes"), make_notes_df(spark, [6]))

    run_concurrently(spark, run_slow_writer, run_fast_writer)
    assert len(attempts) == 1
    assert_valid_partitions_and_offsets(notes.read().collect())


def test_insert_is_not_rewritten_after_concurrent_trim(
    spark, store, notes, monkeypatch
):
    insert(notes, make_notes_df(spark, range(5)))
    other_handle = Store(spark, store.root).table("notes")
    attempts = []
    inject_before_next_commit(notes, monkeypatch, lambda: trim(other_handle, {0: 99}))
    insert(notes, make_notes_df(spark, [5]), before_publish=lambda: attempts.append(1))
    assert (values(notes.read(), "seq"), attempts) == ([1, 2, 4, 5], [1])


def test_snapshot_is_isolated_from_later_inserts(spark, notes):
    insert(notes, make_notes_df(spark, range(3)))
    snapshot = notes.snapshot()
    insert(notes, make_notes_df(spark, range(3, 6)))
    assert values(snapshot.read(), "seq") == [0, 1, 2]


def test_added_columns_read_as_null_without_rewriting_files(spark, notes):
    insert(notes, make_notes_df(spark, [1]))
    original_files = set(notes.read().inputFiles())
    notes.add_columns(StructType.fromDDL("weight int"))
    insert(notes, make_notes_df(spark, [2]).withColumn("weight", lit(7)))
    assert bag(notes.read().select("seq", "weight")) == bag([(1, None), (2, 7)])
    assert original_files < set(notes.read().inputFiles())


def test_restore_preserves_and_validates_positions(spark, notes):
    def restore(partition_code: int, offset: int):
        restore_records(
            notes,
            make_df(
                spark,
                [(" 3", partition_code, offset, 0, 3, None)],
                NOTES_STRUCTURE.record_schema,
            ),
        )

    restore(0, 2**40)
    insert(notes, make_notes_df(spark, [3]))
    stored_df = notes.read().select("record_key", "record_offset")
    assert bag(stored_df) == bag([(" 3", 2**40), ("3", 2**40 + 1)])
    assert notes.snapshot().backlog({}) == 2
    with pytest.raises(ValueError, match="passed already"):
        restore(0, 5)
    with pytest.raises(ValueError, match="not declared"):
        restore(3, 0)


@pytest.mark.parametrize(
    "changes",
    [
        {"partition_count": 0},
        {"key_column": "missing"},
        {"key_column": "note"},
        {"placement": "random"},
        {"columns": StructType().add("id", "long").add("ID", "long")},
        {"columns": StructType().add("id", "long").add("record_offset", "long")},
    ],
)
def test_invalid_structures_are_rejected(changes):
    with pytest.raises(ValueError):
        replace(NOTES_STRUCTURE, **changes)


def test_declare_is_idempotent_and_invalid_catalog_operations_raise(store, notes):
    assert store.declare("notes", NOTES_STRUCTURE).snapshot().number == 0
    with pytest.raises(ConflictError):
        store.declare("notes", replace(NOTES_STRUCTURE, partition_count=4))
    with pytest.raises(ValueError, match="only be raised"):
        notes.add_partitions(2)
    for name in ("missing", "../notes", ""):
        with pytest.raises(UnknownTableError):
            store.table(name)


def test_describe_tables_includes_empty_partitions(spark, store, notes):
    insert(notes, make_df(spark, SAMPLE_NOTES, NOTE_COLUMNS))
    store.declare("unused", replace(NOTES_STRUCTURE, partition_count=1))
    summary_df = describe_tables(store.catalog(), store.positions())
    assert values(summary_df, "column_names") == [["seq", "id", "note"]] * 4
    assert bag(
        summary_df.select("table_name", "partition_code", "records", "last_offset")
    ) == bag(
        [
            ("notes", 0, 3, 2),
            ("notes", 1, 2, 1),
            ("notes", 2, 0, None),
            ("unused", 0, 0, None),
        ]
    )


def test_new_table_handle_loads_latest_commit(spark, store, notes):
    for count in range(4, 15):
        notes.add_partitions(count)
        assert (
            Store(spark, store.root).table("notes").structure.partition_count == count
        )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert new_scratch_path(spark, "job") != new_scratch_path(spark, "job")


@pytest.mark.parametrize("scheme", ["file", "viewfs", "plainfs"])
def test_publish_does_not_overwrite_existing_target(spark, tmp_path, scheme):
    """ViewFs mounts exercise the same calls as a cluster's file systems."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set(
        "fs.plainfs.impl", "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme"
    )
    hadoop_conf.set(f"fs.viewfs.mounttable.{scheme}.link./data", tmp_path.as_uri())
    root = Folder(
        spark, tmp_path.as_uri() if scheme == "file" else f"{scheme}://{scheme}/data"
    )
    for attempt, should_publish in enumerate([True, False]):
        with root.draft() as staging_dir:
            staging_dir.write_json("number.json", attempt)
            assert staging_dir.publish(root / "deep" / "target") == should_publish
    assert (root / "deep" / "target").read_json("number.json") == 0
    assert len(list(tmp_path.rglob("number.json"))) == 1
