"""Tests for cursor filters, pagination and offset counts, checked against plain Python."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tailrace import fetch_page, scan, scan_range
from tailrace.functions.positions import (
    MAX_PUSHED_RANGES,
    collect_cursor,
    normalize_cursor,
)
from tailrace.jobs import discover_jobs
from tailrace.jobs.readers import export_reader_state, restore_cursors
from tailrace.operators import scans
from tailrace.operators.audits import find_offset_gaps
from tailrace.operators.saved_state import parse_checkpoint_offsets
from tailrace.plans.offset_index import (
    BLOCK_SIZE,
    count_offsets_above,
    build_offset_bitmaps,
    find_page_end_cursors,
    with_page_number,
    exclude_offsets,
)
from tailrace.sources.bookmark import Bookmark
from tests import datasets
from tests.support import POSITION_SCHEMA, RecordingConsumer, bag, make_df

STORED_POSITIONS = [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1)]

# Generate offsets near byte, word and block boundaries, including values beyond 32 bits.
offset_strategy = st.builds(
    int.__add__,
    st.sampled_from([0, 56, BLOCK_SIZE - 8, 2**32 - 8, 2**63 - 17]),
    st.integers(0, 16),
)
positions = st.sets(
    st.tuples(st.integers(0, 2), offset_strategy), min_size=10, max_size=120
)
few_examples = settings(max_examples=6, deadline=None, database=None, derandomize=True)


def expected_pages(
    stored: set[tuple[int, int]], page_size: int
) -> list[tuple[int, int, int]]:
    return [
        (
            p,
            o,
            sum(q == p and other_offset < o for q, other_offset in stored) // page_size,
        )
        for p, o in stored
    ]


@pytest.mark.parametrize(
    ("cursor", "expected"),
    [
        (None, STORED_POSITIONS),
        ({0: -1, 1: None, 9: 0, -3: 4}, STORED_POSITIONS),
        ({0: -(2**63)}, STORED_POSITIONS),
        ({0: 1}, [(0, 2), (1, 0), (1, 1)]),
        ({0: 2, 1: 1}, []),
        ({0: 99, 1: 2**63 - 1}, []),
    ],
)
def test_scan_starts_strictly_after_cursor(spark, cursor, expected):
    assert bag(scan(make_df(spark, STORED_POSITIONS, POSITION_SCHEMA), cursor)) == bag(
        expected
    )


def test_scan_reads_only_selected_partitions(spark):
    records = make_df(spark, STORED_POSITIONS, POSITION_SCHEMA)
    assert bag(scan(records, {0: 1, 1: 0}, partitions=[1, 2])) == bag([(1, 1)])
    assert scan(records, partitions=[]).isEmpty()


def test_normalized_cursor_has_exactly_the_declared_partitions():
    assert normalize_cursor({0: 4, 1: None, 7: 2}, 3) == {0: 4, 1: -1, 2: -1}
    assert normalize_cursor(None, 1) == {0: -1}


@pytest.mark.parametrize("width", [4, 4 * MAX_PUSHED_RANGES])
def test_adjacent_ranges_have_no_gaps_or_overlaps(spark, width):
    stored = [
        (partition, offset) for partition in range(width + 1) for offset in range(6)
    ]
    records = make_df(spark, stored, POSITION_SCHEMA)
    start_cursor = {partition: partition % 3 for partition in range(1, width)}
    end_cursor = {partition: 2 + partition % 2 for partition in range(width)}
    in_range = [
        (p, o)
        for p, o in stored
        if start_cursor.get(p, -1) < o <= end_cursor.get(p, -1)
    ]
    assert bag(scan_range(records, start_cursor, end_cursor)) == bag(in_range)
    below = bag(scan_range(records, {}, start_cursor))
    above = bag(scan(records, end_cursor))
    assert below + bag(in_range) + above == bag(stored)
    assert scan_range(records, end_cursor, start_cursor).isEmpty()
    selected_df = scan(records, end_cursor, partitions=range(0, width, 2))
    assert bag(selected_df) == bag(
        (p, o) for p, o in stored if p % 2 == 0 and o > end_cursor.get(p, 9)
    )


def test_fetch_page_returns_next_cursor(spark):
    records = make_df(spark, STORED_POSITIONS, POSITION_SCHEMA)
    cursor = {2: 77}
    pages = []
    for _ in range(4):
        page, cursor = fetch_page(records, cursor, 1)
        pages.append(sorted(bag(page)))
    assert pages == [[(0, 0), (1, 0)], [(0, 1), (1, 1)], [(0, 2)], []]
    assert cursor == {0: 2, 1: 1, 2: 77}


@pytest.mark.parametrize("size", [0, -1, 2.5, None])
def test_page_size_must_be_positive(spark, size):
    with pytest.raises(ValueError, match="page_size"):
        fetch_page(make_df(spark, STORED_POSITIONS, POSITION_SCHEMA), {}, size)


def test_drain_pages_continues_across_plans(spark, folder, monkeypatch):
    monkeypatch.setattr(scans, "PAGES_PER_PLAN", 2)
    consumer = RecordingConsumer()
    assert scans.drain_pages(
        make_df(spark, STORED_POSITIONS, POSITION_SCHEMA), 1, Bookmark(folder), consumer
    )
    assert [len(rows) for rows in consumer.batches.values()] == [2, 2, 1]
    assert Bookmark(folder).progress.cursor == {0: 2, 1: 1}


@few_examples
@given(positions, st.integers(1, 9), st.integers(1, 50))
def test_page_end_cursors_count_records_not_offsets(
    spark, stored, page_size, max_pages
):
    expected = {}
    for partition, offset, page in sorted(expected_pages(stored, page_size)):
        expected.setdefault(page, {})[partition] = offset
    actual = find_page_end_cursors(
        make_df(spark, stored, POSITION_SCHEMA), page_size, max_pages
    )
    assert actual == [expected[page] for page in sorted(expected)][:max_pages]


@few_examples
@given(
    positions,
    st.dictionaries(st.integers(0, 3), st.none() | offset_strategy),
    st.integers(1, 7),
)
def test_page_is_full_for_dense_and_sparse_offsets(skewed, stored, cursor, page_size):
    unread = {(p, o) for p, o in stored if cursor.get(p) is None or o > cursor[p]}
    page = fetch_page(make_df(skewed, stored, POSITION_SCHEMA), cursor, page_size)
    assert bag(page.records) == bag(
        (p, o)
        for p, o, page_number in expected_pages(unread, page_size)
        if page_number == 0
    )


@few_examples
@given(positions, st.integers(1, 9), st.sampled_from([1, 10**9]))
def test_page_numbers(skewed, stored, page_size, max_blocks):
    paged_df = with_page_number(
        make_df(skewed, stored, POSITION_SCHEMA), page_size, "page", max_blocks
    )
    assert bag(paged_df) == bag(expected_pages(stored, page_size))


@few_examples
@given(positions, positions)
def test_count_offsets_above(skewed, stored, start_positions):
    cursors = [*start_positions, (3, 0), (1, -(2**63)), *[(0, -1)] * 9]
    counts_df = count_offsets_above(
        make_df(skewed, cursors, "partition_code int, start bigint"),
        make_df(skewed, stored, POSITION_SCHEMA),
        ["partition_code"],
        "start",
        "above",
    ).drop("end_offset")
    assert bag(counts_df) == bag(
        (p, c, sum(q == p and o > c for q, o in stored)) for p, c in cursors
    )


@few_examples
@given(positions, positions, st.sampled_from([1, 10**9]))
def test_exclude_offsets(skewed, stored, excluded, blocks):
    bitmaps = build_offset_bitmaps(
        make_df(skewed, excluded, POSITION_SCHEMA), ["partition_code"]
    )
    records = make_df(skewed, stored | excluded, POSITION_SCHEMA)
    remaining_df = exclude_offsets(records, bitmaps, ["partition_code"], blocks)
    assert bag(remaining_df) == bag(stored - excluded)


@few_examples
@given(positions)
def test_finds_gaps_between_adjacent_offsets(skewed, stored):
    ordered = sorted(stored | {(1, offset) for offset in range(100, 300)})
    adjacent_pairs = zip(ordered, ordered[1:], strict=False)
    gaps = [
        (p, a + 1, b - 1, b - a - 1)
        for (p, a), (q, b) in adjacent_pairs
        if p == q and b - a > 1
    ]
    assert bag(find_offset_gaps(make_df(skewed, ordered, POSITION_SCHEMA))) == bag(gaps)


def test_cursor_supports_large_partition_codes(spark):
    records = make_df(
        spark,
        [(partition, n) for partition in (1, 70_000) for n in range(3)],
        POSITION_SCHEMA,
    )
    end_cursor = collect_cursor(records.filter("record_offset = 1"))
    wide_cursor = dict.fromkeys(range(2, 3 + MAX_PUSHED_RANGES), 5)
    for extra_offsets in ({}, wide_cursor):
        assert bag(
            scan_range(records, {1: 1, 70_000: 0}, end_cursor | extra_offsets)
        ) == bag([(70_000, 1)])
        assert bag(scan(records, end_cursor | extra_offsets)) == bag(
            [(1, 2), (70_000, 2)]
        )


@pytest.mark.parametrize(
    "job", ["scan_page", "read_between_cursors", "changes_since_cursor"]
)
def test_batch_scans_reject_table_with_too_many_partitions(spark, tmp_path, job):
    catalog = [
        (name, key, 70_001, columns) for name, key, _, columns in datasets.CATALOG
    ]
    with pytest.raises(ValueError, match="at most"):
        discover_jobs()[job](
            spark, str(datasets.write({"store_tables": catalog}, tmp_path))
        )


def test_exported_cursors_round_trip_or_are_reported_as_unsaved(spark, awkward_dir):
    cursors = restore_cursors(spark, str(awkward_dir)).drop("origin")
    state = export_reader_state(spark, str(awkward_dir))
    unsaved_partitions = state.selectExpr(
        "reader", "explode(unsaved) AS partition_code"
    )
    unsaved_cursors = cursors.join(unsaved_partitions, ["reader", "partition_code"])
    assert bag(parse_checkpoint_offsets(state, "reader")) + bag(unsaved_cursors) == bag(
        cursors
    )
    assert min(abs(offset) for *_, offset in bag(unsaved_cursors)) >= 10**18
