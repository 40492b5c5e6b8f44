"""Append rows to a table, handling column lists, keys, partitions and gapless offsets."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    lit,
    raise_error,
    when,
)

from tailrace.functions.cells import get_column_list_error
from tailrace.functions.positions import (
    KEY,
    OFFSET,
    PARTITION,
    POSITION,
    between,
    lookup_by_partition,
)
from tailrace.plans.numbering import ROW_NUMBER, with_row_number, estimate_run_count
from tailrace.plans.skew import GroupProfile, find_groups, salted_join
from tailrace.session import get_hot_group_threshold, run_concurrently
from tailrace.sources.folders import StagingFolder
from tailrace.sources.structure import Structure
from tailrace.sources.table import QUARANTINE, REFUSAL, Snapshot, Table, write_insert
from tailrace.sources.turns import turn


@dataclass(frozen=True)
class Receipt:
    """The result of an insert: per partition, `counts` new records starting at `first_offsets`."""

    first_offsets: dict[int, int] = field(default_factory=dict)
    counts: dict[int, int] = field(default_factory=dict)
    quarantined: int = 0

    @property
    def inserted(self) -> int:
        """The number of new records."""
        return sum(self.counts.values())

    @property
    def next_offsets(self) -> dict[int, int]:
        """The offset after the last new record, for each partition that received records."""
        return {
            code: self.first_offsets[code] + count
            for code, count in self.counts.items()
        }

    def covers(self) -> Column:
        """Return a predicate that matches exactly the inserted records."""
        return between(
            {code: offset - 1 for code, offset in self.first_offsets.items()},
            {code: offset - 1 for code, offset in self.next_offsets.items()},
        )


def insert(
    table: Table,
    df: DataFrame,
    columns: Sequence[str] | None = None,
    *,
    order_by: Sequence[str] = (),
    writer: str | None = None,
    batch_no: int = 0,
    first_batch_no: int | None = None,
    rows_per_file: int = 0,
    keep_placement: bool = False,
    before_publish: Callable[[], object] = lambda: None,
) -> Receipt:
    """Append `df` in a single atomic commit.

    Rows with a null key, or with a reason in a `_refusal` column, go to the table's
    quarantine in the same commit. `df` is evaluated more than once, so it must be
    deterministic, and is worth caching if it is expensive. Concurrent writers lock the table
    for their final write, which assigns the offsets.

    Args:
        columns: The columns supplied, in any order; the others are stored as null.
            Defaults to all declared columns.
        order_by: Columns of `df` that order the new offsets within a partition.
        writer: With `batch_no`, forms the idempotency key: resubmitting the insert is a no-op.
            A writer's batch numbers must increase.
        first_batch_no: Start of the range, for an insert that covers all batches up to `batch_no`.
            The insert is a no-op if the writer has committed any of them.
        rows_per_file: Maximum number of records per file; 0 for no limit.
        keep_placement: Take `record_key` from `df`, and `partition_code` too where `df`
            has one, instead of deriving them from the key column.
        before_publish: Called after the files are written. If it raises, nothing is published.
    """
    batch_id = _WriterBatchId(
        writer, batch_no if first_batch_no is None else first_batch_no, batch_no
    )
    while not batch_id.is_used(head := table.snapshot()):
        structure = head.structure
        names = structure.writable.names if columns is None else list(columns)
        structure.check_insert_columns(names)
        validated = _with_rejection_reason(
            df, KEY if keep_placement else structure.key_column
        )
        assigned, sort_columns = _assign_partitions(
            validated, structure, names, order_by, keep_placement
        )
        with table.folder.draft() as spill_dir:
            batch = _NumberedBatch(
                structure, assigned, sort_columns, validated, spill_dir
            )
            if receipt := batch.commit(table, batch_id, rows_per_file, before_publish):
                return receipt
    # The previous attempt may have failed after committing but before notifying readers.
    table.announce(head.number)
    return Receipt()


def restore_records(table: Table, records: DataFrame, rows_per_file: int = 0) -> None:
    """Append records at their existing positions, for example when importing a table.

    Their offsets must exceed all stored offsets in each partition, since a reader's cursor may
    have passed any lower offset. Each task sorts and writes its own records, without a shuffle.
    """
    schema = table.structure.record_schema
    with table.folder.draft() as staging:
        sorted_df = records.select(*schema.names).sortWithinPartitions(*POSITION)
        write_insert(sorted_df, staging, rows_per_file)
        offset_ranges = (
            staging.read(schema).groupBy(PARTITION).agg(F.min(OFFSET), F.max(OFFSET))
        )
        offset_ranges = offset_ranges.take(table.structure.partition_count + 1)
        while offset_ranges:
            head = table.snapshot()
            for code, first, _ in offset_ranges:
                if code not in range(head.structure.partition_count):
                    raise ValueError(f"partition {code} is not declared")
                if first < head.next_offsets.get(code, 0):
                    raise ValueError(
                        f"offset {first} of partition {code} has been passed already"
                    )
            first_offsets = {
                code: first for code, first, _ in offset_ranges
            } | head.first_offsets
            next_offsets = head.next_offsets | {
                code: last + 1 for code, _, last in offset_ranges
            }
            if table.commit(
                staging, head, first_offsets=first_offsets, next_offsets=next_offsets
            ):
                return


def apply_column_lists(
    df: DataFrame, writers: DataFrame, structure: Structure
) -> DataFrame:
    """Prepare rows for `insert` by nulling declared columns not in the writer's `insert_columns`.

    Rows from an unknown writer, or one with an invalid column list, keep their values and get
    a rejection reason in `_refusal`. Each list is validated once, not once per row.
    """
    declared = structure.writable.names
    names = col("insert_columns")
    column_lists = writers.select(
        "writer_id",
        get_column_list_error(names, lit(declared), lit(structure.key_column)).alias(
            "_fault"
        ),
        array(*(array_contains(names, name) for name in declared)).alias("_supplies"),
    )
    reason = when(col("_supplies").isNull(), "unknown_writer").otherwise(col("_fault"))
    values = {
        name: when(reason.isNotNull() | col("_supplies")[index], col(name))
        for index, name in enumerate(declared)
    }
    joined = salted_join(df, column_lists, find_groups(df, ["writer_id"]))
    return joined.withColumns(values | {REFUSAL: reason}).drop("_fault", "_supplies")


def _with_rejection_reason(df: DataFrame, key_column: str) -> DataFrame:
    existing_reason = [col(REFUSAL)] if REFUSAL in df.columns else []
    null_key = when(col(key_column).isNull(), "null_key")
    return df.withColumn(REFUSAL, coalesce(*existing_reason, null_key))


def _assign_partitions(
    validated: DataFrame,
    structure: Structure,
    supplied: Sequence[str],
    order_by: Sequence[str],
    keep_placement: bool,
) -> tuple[DataFrame, list[str]]:
    """Return typed rows with their key and partition (null if rejected), and the sort columns."""
    payload = [
        (col(c.name) if c.name in supplied else lit(None))
        .cast(c.dataType)
        .alias(c.name)
        for c in structure.columns
    ]
    stored = set(supplied) & set(structure.columns.names)
    sort_columns = [name if name in stored else f"_order_{name}" for name in order_by]
    sort_only = [
        col(name).alias(f"_order_{name}") for name in order_by if name not in stored
    ]
    key_type = structure.writable[structure.key_column].dataType
    key = col(KEY) if keep_placement else col(structure.key_column).cast(key_type)
    override = (
        col(PARTITION)
        if keep_placement and PARTITION in validated.columns
        else lit(None)
    )
    typed = validated.select(
        key.cast("string").alias(KEY),
        override.alias(PARTITION),
        *payload,
        *sort_only,
        REFUSAL,
    )
    partition = when(
        col(REFUSAL).isNull(), coalesce(PARTITION, structure.home_partition())
    )
    return typed.withColumn(PARTITION, partition).drop(REFUSAL), sort_columns


@dataclass(frozen=True)
class _WriterBatchId:
    """An insert's idempotency key: its writer and the range of batch numbers it covers."""

    writer: str | None
    first: int
    last: int

    def is_used(self, head: Snapshot) -> bool:
        return head.has_batch(self.writer, self.first)

    def punched(self, head: Snapshot) -> dict[str, int]:
        return head.writers | ({} if self.writer is None else {self.writer: self.last})


class _NumberedBatch:
    """Rows counted and numbered per partition, ready to be written at any starting offsets."""

    def __init__(
        self,
        structure: Structure,
        assigned: DataFrame,
        sort_columns: list[str],
        validated: DataFrame,
        spill_dir: StagingFolder,
    ):
        counts = dict(
            assigned.groupBy(PARTITION).count().take(structure.partition_count + 2)
        )
        self._structure = structure
        self._refused = validated.filter(col(REFUSAL).isNotNull())
        self._refused_count = counts.pop(None, 0)
        self._counts = counts
        if undeclared := counts.keys() - range(structure.partition_count):
            raise ValueError(f"undeclared partitions: {sorted(undeclared)}")

        spark = assigned.sparkSession
        sizes = list(counts.values())
        accepted = assigned.filter(col(PARTITION).isNotNull())
        if max(sizes, default=0) > get_hot_group_threshold(spark):
            partition_groups = GroupProfile([PARTITION], sizes, lit(True))
        else:
            partition_groups = GroupProfile([PARTITION], [], lit(False))
            # Without repartitioning, Spark would write all files of a small insert in one task.
            num_tasks = min(estimate_run_count(spark, sum(sizes)), max(len(sizes), 1))
            accepted = accepted.repartition(num_tasks, PARTITION)
        self._rows = with_row_number(
            accepted, partition_groups, sort_columns, spill_dir
        )

    def commit(
        self,
        table: Table,
        batch_id: _WriterBatchId,
        rows_per_file: int,
        before_publish: Callable[[], object],
    ) -> Receipt | None:
        """Append the rows, rewriting them only if another insert bypasses the write lock.

        Returns None if the batch ID was committed concurrently, or if the table's structure has
        changed and partitions must be reassigned.
        """
        if not (self._counts or self._refused_count):
            return Receipt()
        with turn(table.folder):
            while receipt := self._receipt(table.snapshot(), batch_id):
                with table.folder.draft() as staging:
                    self._write(staging, receipt.first_offsets, rows_per_file)
                    before_publish()
                    while self._receipt(head := table.snapshot(), batch_id) == receipt:
                        if table.commit(
                            staging,
                            head,
                            first_offsets=receipt.first_offsets | head.first_offsets,
                            next_offsets=head.next_offsets | receipt.next_offsets,
                            writers=batch_id.punched(head),
                            quarantined=head.quarantined + receipt.quarantined,
                        ):
                            return receipt
        return None

    def _receipt(self, head: Snapshot, batch_id: _WriterBatchId) -> Receipt | None:
        """Return the receipt for appending after `head`, or None if that is no longer possible."""
        if head.structure != self._structure or batch_id.is_used(head):
            return None
        first_offsets = {code: head.next_offsets.get(code, 0) for code in self._counts}
        return Receipt(first_offsets, self._counts, self._refused_count)

    def _write(
        self, staging: StagingFolder, first_offsets: dict[int, int], rows_per_file: int
    ) -> None:
        row_no = col(ROW_NUMBER)
        offset = when(
            row_no < lookup_by_partition(self._counts, 0),
            row_no + lookup_by_partition(first_offsets, 0),
        ).otherwise(
            raise_error("the rows of an insert changed after they were counted")
        )
        records = self._rows.withColumn(OFFSET, offset).select(
            *self._structure.record_schema.names
        )
        writes = []
        if self._counts:
            writes.append(lambda: write_insert(records, staging, rows_per_file))
        if self._refused_count:
            writes.append(
                lambda: self._refused.write.parquet(f"{staging}/{QUARANTINE}")
            )
        run_concurrently(records.sparkSession, *writes)
