"""Delete and compact records. Positions never change, so every cursor stays valid.

Each operation writes replacements for the affected segments and swaps them in with one
atomic commit that preserves concurrent inserts. Segments are replaced as a contiguous range,
from the first affected one to the last, so a few rows per partition describe any rewrite.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_count,
    col,
    lead,
    least,
    lit,
    row_number,
    when,
    zeroifnull,
)

from tailrace.errors import require_positive
from tailrace.functions.positions import (
    KEY,
    OFFSET,
    PARTITION,
    POSITION,
    SavedCursor,
    between,
    lookup_by_partition,
)
from tailrace.operators.catalog import (
    offset_range_aggs,
    get_offset_ranges,
    generate_partition_codes,
)
from tailrace.plans.offset_index import (
    build_offset_bitmaps,
    offset_block,
    with_page_number,
    exclude_offsets,
)
from tailrace.plans.skew import find_groups, salted_join
from tailrace.sources.segments import (
    PACKED,
    REWRITE,
    SEGMENT,
    SegmentRange,
    in_segments,
)
from tailrace.sources.table import Snapshot, Table, write_rewrite


@dataclass(frozen=True)
class RewriteResult:
    """The outcome of a rewrite.

    Attributes:
        removed: The number of records deleted from each previously non-empty partition.
        replaced: The segments that no longer belong to the table. Their files are retained
            for active readers until `Table.discard` deletes them.
    """

    removed: dict[int, int]
    replaced: list[SegmentRange]


def trim(table: Table, cutoff: SavedCursor) -> RewriteResult:
    """Delete the records at or below `cutoff`, without a shuffle or copying deleted records."""
    snapshot = table.snapshot()
    records = snapshot.read_segments()
    is_expired = between({}, cutoff)
    scope = _RewriteScope(table, snapshot, records, is_expired, is_expired.cast("long"))
    return scope.replace(scope.affected_records().filter(~is_expired))


def delete_keys(table: Table, keys: DataFrame) -> RewriteResult:
    """Delete every record whose `record_key` is in `keys`, across all partitions."""
    snapshot = table.snapshot()
    locations = snapshot.read_segments().select(KEY, *SEGMENT, OFFSET)
    target_keys = keys.select(KEY).distinct().withColumn("listed", lit(True))
    flagged = salted_join(locations, target_keys, find_groups(locations, [KEY]))
    return _delete_records(table, snapshot, flagged.filter("listed"))


def drop_superseded(table: Table, cutoff: SavedCursor) -> RewriteResult:
    """Delete the records up to `cutoff` that are not the latest for their key and partition."""
    snapshot = table.snapshot()
    records = snapshot.read_segments()
    latest = (
        records.groupBy(PARTITION, KEY)
        .agg(F.max(OFFSET).alias(OFFSET))
        .select(*POSITION)
    )
    superseded = records.filter(between({}, cutoff)).join(
        latest, list(POSITION), "left_anti"
    )
    return _delete_records(table, snapshot, superseded)


def compact_files(table: Table, rows_per_file: int) -> RewriteResult:
    """Merge each partition's files, in offset order, into files of exactly `rows_per_file` rows.

    Only the last file may be smaller. A partition is rewritten from the first file that violates
    this rule, so the cost of regular compaction is proportional to the new data. Each output file
    has its own shuffle key, so a hot partition is written by many tasks.
    """
    require_positive(rows_per_file=rows_per_file)
    snapshot = table.snapshot()
    files = (
        snapshot.read_segments()
        .groupBy(*SEGMENT, "_metadata.file_path")
        .agg(*offset_range_aggs())
    )
    window = Window.partitionBy("_partition")
    row_count = col("records")
    next_file_start = lead("first_offset").over(window.orderBy("first_offset"))
    is_compacted = when(next_file_start.isNull(), row_count <= rows_per_file).otherwise(
        (row_count == rows_per_file) & (col("last_offset") < next_file_start)
    )
    flagged = files.withColumn("fault", when(~is_compacted, col("first_offset")))
    flagged = flagged.withColumn(
        "is_loose", col("last_offset") >= F.min("fault").over(window)
    )
    scope = _RewriteScope(table, snapshot, flagged, col("is_loose"), lit(0))

    to_compact = scope.affected_records()
    num_blocks = least(F.count("*"), F.max(offset_block()) - F.min(offset_block()) + 1)
    sizes = to_compact.groupBy(PARTITION).agg(F.count("*"), num_blocks).collect()
    num_full_files = lookup_by_partition(
        {code: count // rows_per_file for code, count, _ in sizes}, 0
    )
    numbered = with_page_number(
        to_compact, rows_per_file, "_file", sum(num_blocks for *_, num_blocks in sizes)
    )
    kind = when(col("_file") < num_full_files, PACKED).otherwise(REWRITE)
    repartitioned = numbered.withColumn("_kind", kind).repartition(PARTITION, "_file")
    return scope.replace(repartitioned, rows_per_file)


def describe_files(table: Table, *aggs: Column) -> DataFrame:
    """Return each data file's partition, `file_no` in offset order, offset range and `aggs`."""
    files = table.read().groupBy(
        PARTITION, col("_metadata.file_path").alias("file_path")
    )
    file_stats = files.agg(*offset_range_aggs(), *aggs)
    file_no = (
        row_number().over(Window.partitionBy(PARTITION).orderBy("first_offset")) - 1
    )
    return file_stats.select(
        PARTITION, file_no.alias("file_no"), *file_stats.columns[1:]
    )


def build_deletion_report(table: Table, rewrite: RewriteResult) -> DataFrame:
    """Report `removed` and current `kept` counts for each previously non-empty partition."""
    snapshot = table.snapshot()
    return (
        generate_partition_codes(table.spark, snapshot.structure.partition_count)
        .withColumn("removed", lookup_by_partition(rewrite.removed, -1))
        .filter("removed >= 0")
        .join(get_offset_ranges(snapshot.read(), PARTITION), PARTITION, "left")
        .select(
            PARTITION,
            "removed",
            zeroifnull("records").alias("kept"),
            "first_offset",
            "last_offset",
            lookup_by_partition(snapshot.next_offsets, 0).alias("next_offset"),
        )
    )


def _delete_records(
    table: Table, snapshot: Snapshot, to_delete: DataFrame
) -> RewriteResult:
    """Delete the records at the segments and offsets in `to_delete`."""
    with table.folder.holding(build_offset_bitmaps(to_delete, SEGMENT)) as bitmaps:
        delete_counts = bitmaps.select(*SEGMENT, bitmap_count("bitmap").alias("size"))
        delete_counts = delete_counts.unionByName(
            snapshot.read_segments().select(*SEGMENT), allowMissingColumns=True
        )
        scope = _RewriteScope(
            table, snapshot, delete_counts, col("size") > 0, col("size")
        )
        affected = snapshot.read_segments().filter(in_segments(scope.affected))
        retained = exclude_offsets(affected, bitmaps, SEGMENT, bitmaps.count())
        return scope.replace(retained.withColumn("_kind", lit(REWRITE)))


class _RewriteScope:
    """The commit ranges that hold records and that a rewrite affects, per kind and partition.

    `df` must have the `SEGMENT` columns, and at least one row for every segment of the snapshot.
    """

    def __init__(
        self,
        table: Table,
        snapshot: Snapshot,
        df: DataFrame,
        is_affected: Column,
        removed_count: Column,
    ):
        self._table, self._snapshot = table, snapshot
        affected_commit = when(is_affected, col("_commit"))
        self._found: list[Row] = (
            df.groupBy(col("_kind").alias("kind"), col("_partition").alias("code"))
            .agg(
                F.min("_commit").alias("first"),
                F.max("_commit").alias("last"),
                F.min(affected_commit).alias("first_hit"),
                F.max(affected_commit).alias("last_hit"),
                F.sum(removed_count).alias("removed"),
            )
            .collect()
        )
        self.affected = sorted(
            SegmentRange(row.kind, row.code, row.first_hit, row.last_hit)
            for row in self._found
            if row.first_hit
        )

    def affected_records(self) -> DataFrame:
        """Return the records of the affected segments, with `_kind` set to `REWRITE`."""
        records = self._snapshot.read_segments().filter(in_segments(self.affected))
        return records.withColumn("_kind", lit(REWRITE))

    def replace(self, replacement: DataFrame, rows_per_file: int = 0) -> RewriteResult:
        """Replace the affected segments with `replacement`, partitioned by `_kind`."""
        removed_counts: Counter[int] = Counter()
        replaced_ranges, retained_ranges = [], []
        for row in self._found:
            removed_counts[row.code] += row.removed or 0
            if not row.first_hit:
                retained_ranges.append((row.first, row.last))
                continue
            retained_ranges += [
                (row.first, row.first_hit - 1),
                (row.last_hit + 1, row.last),
            ]
            # Extend over commits with no such segment, so ranges from separate rewrites can merge.
            first = 0 if row.first_hit == row.first else row.first_hit
            last = self._snapshot.number if row.last_hit == row.last else row.last_hit
            replaced_ranges.append(SegmentRange(row.kind, row.code, first, last))
        if replaced_ranges:
            with self._table.folder.draft() as staging:
                records = replacement.select(
                    *self._snapshot.structure.record_schema.names, "_kind"
                )
                write_rewrite(records, staging, rows_per_file)
                self._table.commit_rewrite(
                    staging, self._snapshot, replaced_ranges, retained_ranges
                )
        return RewriteResult(dict(removed_counts), self.affected)
