"""Split a reader's backlog into fetches without payload I/O growing with the number of fetches.

Fetches are planned from positions only. A stored table serves each fetch from the commits and
row groups that contain it. An exported table may be unsorted, which would cost a full scan per
fetch, so a large backlog is first staged into one folder per fetch.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from itertools import accumulate
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, get, lit, when
from pyspark.sql.types import StructType

from tailrace.functions.positions import BEGINNING, OFFSET, PARTITION, Cursor
from tailrace.operators.scans import PAGES_PER_PLAN, scan, scan_range
from tailrace.plans.offset_index import find_page_end_cursors
from tailrace.sources.dataset import ExportedTable
from tailrace.sources.folders import StagingFolder, Folder
from tailrace.sources.table import Table

# Staging a backlog reads it twice, so it only pays off for three or more fetches.
MAX_DIRECT_FETCHES = 2
PLAN_FILE = "_plan.json"


class StoredTableFetcher:
    """Plans and reads fetches of `size` records per partition from a stored table."""

    def __init__(self, table: Table, size: int, partitions: Collection[int] | None):
        self._table = table
        self._size = size
        self._partitions = partitions

    def plan(self, cursor: Cursor) -> list[Cursor]:
        """Return the end cursors of the next fetches. Needs no Spark job if the reader keeps up."""
        head = self._table.snapshot()
        partitions = self._partitions
        backlog = head.backlog(cursor, partitions)
        if backlog <= 0:
            return []
        may_be_deleted = (
            self._table.first_unread(head, cursor, partitions) < head.rewritten_at
        )
        if backlog > self._size or may_be_deleted:
            return find_page_end_cursors(
                self._table.read(cursor, partitions), self._size, PAGES_PER_PLAN
            )
        end_offsets = {
            pid: offset
            for pid, offset in head.end.items()
            if partitions is None or pid in partitions
        }
        return [
            {
                pid: offset
                for pid, offset in end_offsets.items()
                if offset > cursor.get(pid, BEGINNING)
            }
        ]

    def read(self, start: Cursor, end: Cursor) -> DataFrame:
        """Read one fetch from the files that currently contain it."""
        return self._table.read_range(start, end)

    def release(self) -> None:
        """Do nothing, as no resources are held between fetches."""


class ExportedTableFetcher:
    """Plans and reads fetches of `size` records per partition from an exported table.

    A staged backlog is published under `checkpoint` so that a restarted reader can reuse it.
    """

    def __init__(
        self,
        table: ExportedTable,
        size: int,
        partitions: Collection[int] | None,
        schema: StructType,
        checkpoint: Folder,
    ):
        self._table = table
        self._size = size
        self._partitions = partitions
        self._schema = schema
        self._checkpoint = checkpoint
        self._settings = [size, partitions and sorted(partitions), schema.names]
        self._own: StagingFolder | None = None
        self._dealt, self._borders = checkpoint, []
        for name in checkpoint.names("backlog-")[-1:]:
            saved_plan = (checkpoint / name).read_json(PLAN_FILE)
            if saved_plan["settings"] == self._settings:
                self._dealt = checkpoint / name
                self._borders = list(map(dict, saved_plan["borders"]))

    def plan(self, cursor: Cursor) -> list[Cursor]:
        """Return the end cursors of the next fetches, staging the backlog if it is large."""
        if cursor in self._borders[:-1]:
            return self._borders[self._borders.index(cursor) + 1 :] + self._ends(
                self._borders[-1]
            )
        end_cursors = self._ends(cursor)
        if len(end_cursors) > MAX_DIRECT_FETCHES:
            self._deal(list(accumulate([cursor, *end_cursors], or_)))
        return end_cursors

    def read(self, start: Cursor, end: Cursor) -> DataFrame:
        """Read one fetch, using its staged folder if there is one."""
        if start in self._borders[:-1]:
            fetch_index = self._borders.index(start)
            if self._borders[fetch_index + 1] == start | end:
                return (self._dealt / f"_fetch={fetch_index}").read(self._schema)
        return scan_range(self._table.read(), start, end)

    def release(self) -> None:
        """Delete any backlog staged by this run, once it has been fully delivered."""
        if self._own:
            self._own.remove()
        self._own, self._borders = None, []

    def _ends(self, cursor: Cursor) -> list[Cursor]:
        unread_df = scan(self._table.read(), cursor, self._partitions)
        return find_page_end_cursors(unread_df, self._size, PAGES_PER_PLAN)

    def _deal(self, boundaries: list[Cursor]) -> None:
        records = self._table.read().select(*self._schema.names)
        backlog_df = scan_range(records, boundaries[0], boundaries[-1])
        numbered_df = _with_fetch_number(backlog_df, boundaries[:-1]).hint(
            "rebalance", "_fetch"
        )
        target = (
            self._checkpoint / f"backlog-{len(self._checkpoint.names('backlog-')):06d}"
        )
        with self._checkpoint.draft() as staging:
            numbered_df.write.partitionBy("_fetch").parquet(staging.path)
            boundary_items = [list(boundary.items()) for boundary in boundaries]
            staging.write_json(
                PLAN_FILE, {"settings": self._settings, "borders": boundary_items}
            )
            if staging.publish(target):
                self._own, self._dealt, self._borders = staging, target, boundaries


def _with_fetch_number(records: DataFrame, start_cursors: list[Cursor]) -> DataFrame:
    """Add `_fetch`, the index of the last start cursor before each record, using binary search."""
    partition_ids = range(max(start_cursors[-1]) + 1)
    offsets_json = json.dumps(
        [
            [start.get(pid, BEGINNING) for start in start_cursors]
            for pid in partition_ids
        ]
    )
    start_offsets = get(
        from_json(lit(offsets_json), "array<array<long>>"), col(PARTITION)
    )
    records = records.withColumn("_fetch", lit(0))
    for bit in reversed(range((len(start_cursors) - 1).bit_length())):
        candidate = col("_fetch") + 2**bit
        is_after_start = get(start_offsets, candidate) < col(OFFSET)
        records = records.withColumn(
            "_fetch", when(is_after_start, candidate).otherwise(col("_fetch"))
        )
    return records
