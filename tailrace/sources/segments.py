"""Segments: folders that each hold the files for one commit, kind and partition.

A segment is the unit that a rewrite replaces. Segments and commits are always referenced by
range, so their metadata does not grow with the number of commits.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

# The partition columns that Spark derives from a segment's path, in nesting order.
SEGMENT = ("_commit", "_kind", "_partition")

INSERT = "insert"
# Records moved by maintenance. Compaction stores full files separately so later runs can skip them.
REWRITE, PACKED = "rewrite", "packed"

Span = tuple[int, int]


class SegmentRange(NamedTuple):
    """The segments of one kind and partition in the commits from `first` through `last`."""

    kind: str
    partition: int
    first: int
    last: int

    def covers(self, other: SegmentRange) -> bool:
        """Return whether this range fully contains `other`."""
        return (
            self[:2] == other[:2]
            and self.first <= other.first
            and other.last <= self.last
        )


def in_segments(
    ranges: Iterable[SegmentRange],
    kind_col: str = "_kind",
    partition_col: str = "_partition",
) -> Column:
    """Return a predicate matching files in `ranges`. Spark evaluates it from the file path."""
    by_partition: dict[int, list[dict]] = {}
    for segment_range in ranges:
        by_partition.setdefault(segment_range.partition, []).append(
            segment_range._asdict()
        )
    if not by_partition:
        return lit(False)
    encoded = json.dumps(
        [by_partition.get(code, []) for code in range(max(by_partition) + 1)]
    )
    lookup = f"from_json('{encoded}', 'array<array<struct<kind string, first long, last long>>>')"
    predicate = (
        f"own -> own.kind = {kind_col} AND _commit >= own.first AND _commit <= own.last"
    )
    return expr(f"coalesce(exists(get({lookup}, {partition_col}), {predicate}), false)")


def merge_segment_ranges(ranges: Iterable[SegmentRange]) -> list[SegmentRange]:
    """Merge overlapping and adjacent ranges that have the same kind and partition."""
    return [
        SegmentRange(*group_key, *span)
        for group_key, group in groupby(
            sorted(ranges), key=lambda segment_range: segment_range[:2]
        )
        for span in union(segment_range[2:] for segment_range in group)
    ]


def union(spans: Iterable[Span]) -> list[Span]:
    """Merge inclusive ranges into a sorted list of disjoint, non-adjacent ranges."""
    merged: list[Span] = []
    for first, last in sorted(span for span in spans if span[0] <= span[1]):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(merged[-1][1], last))
        else:
            merged.append((first, last))
    return merged


def intersect_spans(left: Iterable[Span], right: list[Span]) -> list[Span]:
    """Return the intersection of two lists of inclusive ranges."""
    return union((max(a, c), min(b, d)) for a, b in left for c, d in right)
