"""Record positions, cursors, and the filters that select records by cursor.

A cursor maps each partition to its last consumed offset. Reading always resumes strictly
after that offset, and a partition without an entry starts at `BEGINNING`.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping
from functools import reduce
from itertools import batched, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct

KEY = "record_key"
PARTITION = "partition_code"
OFFSET = "record_offset"
POSITION = (PARTITION, OFFSET)
ENVELOPE = (KEY, PARTITION, OFFSET)
SOURCE_POSITION = ("source_partition", "source_offset")

BEGINNING = -1
MAX_OFFSET = 2**63 - 1
MAX_PARTITIONS = 65_536

# Parquet can skip row groups using an OR of ranges, but a long one is too big for the JVM to compile.
# Larger cursors push down the outer bounds of partition groups, then filter exactly with a lookup.
MAX_PUSHED_RANGES = 40

Cursor = dict[int, int]
SavedCursor = Mapping[int, int | None]


def normalize_cursor(cursor: SavedCursor | None, partition_count: int) -> Cursor:
    """Return a cursor with exactly one entry per declared partition.

    Missing and null offsets default to `BEGINNING`, and undeclared partitions are dropped.
    """
    offsets = _known(cursor or {})
    return {
        partition: offsets.get(partition, BEGINNING)
        for partition in range(partition_count)
    }


def lookup_by_partition(values: Mapping[int, int], default: int) -> Column:
    """Look up the row's partition in `values`, falling back to `default`."""
    if max(values, default=0) >= MAX_PARTITIONS:
        entries = ", ".join(
            f"{partition}L, {value}L" for partition, value in values.items()
        )
        return expr(
            f"coalesce(try_element_at(map({entries}), {PARTITION}), {default}L)"
        )
    elements = ", ".join(
        f"{values.get(p, default)}L" for p in range(max(values, default=0) + 1)
    )
    return expr(f"coalesce(get(array({elements}), {PARTITION}), {default}L)")


def after(cursor: SavedCursor, partitions: Collection[int] | None = None) -> Column:
    """Build a filter for the records after `cursor`, optionally restricted to `partitions`."""
    consumed = {p: offset for p, offset in _known(cursor).items() if offset > BEGINNING}
    if partitions is not None:
        return between(consumed, dict.fromkeys(partitions, MAX_OFFSET))
    if not consumed:
        return lit(True)
    # Express partitions without an entry as ranges, because NOT IN would disable data skipping.
    boundaries = sorted({0, *consumed, *(p + 1 for p in consumed)})
    ranges = [
        _OffsetRange(start, stop - 1, consumed.get(start, BEGINNING), MAX_OFFSET)
        for start, stop in pairwise(boundaries)
    ]
    pushdown_filter = _build_pushdown_filter(ranges) | (col(PARTITION) > max(consumed))
    if len(ranges) <= MAX_PUSHED_RANGES:
        return pushdown_filter
    return pushdown_filter & (col(OFFSET) > lookup_by_partition(consumed, BEGINNING))


def between(start: SavedCursor, end: SavedCursor) -> Column:
    """Build a filter for the records from `start` (exclusive) to `end` (inclusive)."""
    lower, upper = _known(start), _known(end)
    ranges = [
        _OffsetRange(p, p, lower.get(p, BEGINNING), upper[p]) for p in sorted(upper)
    ]
    ranges = [r for r in ranges if r.above < r.through]
    if len(ranges) <= MAX_PUSHED_RANGES:
        return _build_pushdown_filter(ranges)
    return (
        _build_pushdown_filter(ranges)
        & (col(OFFSET) > lookup_by_partition(lower, BEGINNING))
        & (col(OFFSET) <= lookup_by_partition(upper, BEGINNING))
    )


def recency_sort_key() -> Column:
    """Return the sort key for records of the same key: offset, then partition as a tiebreaker."""
    return struct(OFFSET, PARTITION)


def union_table_positions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the record positions of several tables, adding a `table_name` column."""
    position_dfs = (
        df.select(lit(name).alias("table_name"), *POSITION)
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, position_dfs)


def collect_cursor(offsets_df: DataFrame) -> Cursor:
    """Collect a DataFrame with one offset per partition into a cursor.

    Null offsets and negative partition codes are dropped. To bound the collected result, this
    raises `ValueError` if there are more than `MAX_PARTITIONS` entries.
    """
    valid_df = offsets_df.filter(col(OFFSET).isNotNull() & (col(PARTITION) >= 0))
    rows = valid_df.select(*POSITION).limit(MAX_PARTITIONS + 1).collect()
    if len(rows) > MAX_PARTITIONS:
        raise ValueError(f"a cursor has at most {MAX_PARTITIONS} entries")
    return dict(rows)


def as_source_rows(df: DataFrame) -> DataFrame:
    """Rename the position columns to the source position columns, for writing to another table."""
    column_mapping = dict(zip(POSITION, SOURCE_POSITION, strict=True))
    return df.drop(*SOURCE_POSITION).withColumnsRenamed(column_mapping)


class _OffsetRange(NamedTuple):
    """The offset range (`above`, `through`] across consecutive partitions."""

    first_code: int
    last_code: int
    above: int
    through: int


def _build_pushdown_filter(ranges: list[_OffsetRange]) -> Column:
    """Build a Parquet pushdown filter. Above `MAX_PUSHED_RANGES`, it may match extra rows."""
    if not ranges:
        return lit(False)

    def build_bounding_predicate(group: tuple[_OffsetRange, ...]) -> str:
        first = group[0].first_code
        last = group[-1].last_code
        lower = min(r.above for r in group)
        upper = max(r.through for r in group)
        partition_clause = (
            f"= {first}" if first == last else f"BETWEEN {first} AND {last}"
        )
        upper_clause = f" AND {OFFSET} <= {upper}L" if upper < MAX_OFFSET else ""
        return f"({PARTITION} {partition_clause} AND {OFFSET} > {lower}L{upper_clause})"

    group_size = math.ceil(len(ranges) / MAX_PUSHED_RANGES)
    return expr(" OR ".join(map(build_bounding_predicate, batched(ranges, group_size))))


def _known(cursor: SavedCursor) -> Cursor:
    return {
        int(p): int(offset)
        for p, offset in cursor.items()
        if offset is not None and p >= 0
    }
