"""Shared job setup: the input dataset and a new scratch folder for output."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tailrace.functions.positions import SavedCursor
from tailrace.operators.inserts import restore_records
from tailrace.sources.dataset import SCHEMAS, Dataset
from tailrace.sources.folders import Folder, new_scratch_folder
from tailrace.sources.store import Store
from tailrace.sources.structure import Structure
from tailrace.sources.table import Table
from tailrace.streaming.reader import Reader, tail

# Scale the fetch size with the cluster so that even one partition's backlog uses every core.
FETCH_SIZE_PER_CORE = 5_000_000
# Number of batches that incremental jobs split a backlog into, even a small one.
STEPS = 3
# Number of parallel consumers that share the records of a tailed table.
TAIL_CONSUMERS = 8

# Start date (a Monday) of the four weeks of readings.
FIRST_DAY = date(2025, 3, 3)

READING_PAYLOAD = (
    "reading_id",
    "device_id",
    "taken_at",
    "metric",
    "amount",
    "status",
    "note",
)
DEVICE_PAYLOAD = ("change_id", "device_id", "changed_at", "site", "firmware", "retired")


class Workspace:
    """Context for one job run: input `data`, a scratch `folder`, and a table `store` inside it."""

    def __init__(self, spark: SparkSession, data_dir: str, job: str):
        self.data = Dataset(spark, data_dir)
        self.folder = new_scratch_folder(spark, job)
        self.store = Store(spark, self.folder / "tables")
        self.fetch_size = FETCH_SIZE_PER_CORE * spark.sparkContext.defaultParallelism

    def checkpoint(self, name: str = "main") -> Folder:
        """Return the checkpoint folder for the named stream."""
        return self.folder / "checkpoints" / name

    def copy_of(self, table_name: str, condition: Column | None = None) -> Table:
        """Create a writable, optionally filtered copy of a stored table, preserving positions."""
        source = self.data.table(table_name)
        target = self.store.declare(table_name, source.structure)
        restore_records(
            target,
            source.read() if condition is None else source.read().filter(condition),
        )
        return target

    def reader(
        self,
        table_name: str,
        columns: Sequence[str] | None = None,
        *,
        name: str = "main",
        cursor: SavedCursor | None = None,
        fetches: int = 1,
    ) -> Reader:
        """Create a reader that consumes a stored table in order, in at least `fetches` fetches."""
        fetch_size = self.fetch_size_for(table_name, fetches)
        return Reader(
            self.data,
            table_name,
            fetch_size,
            self.checkpoint(name),
            cursor,
            columns=columns,
        )

    def fetch_size_for(self, table_name: str, fetches: int) -> int:
        """Return a fetch size that splits a stored table into at least `fetches` fetches."""
        if fetches == 1:
            return self.fetch_size
        max_partition_size = self.data.table(table_name).backlog({})
        return min(max(1, math.ceil(max_partition_size / fetches)), self.fetch_size)

    def tail(self, table_name: str, cursor: SavedCursor | None = None) -> DataFrame:
        """Stream a stored table for a query that uses the main checkpoint."""
        return tail(self.data, table_name, cursor, checkpoint=self.checkpoint())

    def tail_in_steps(
        self, table_name: str, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Stream a stored table in `STEPS` micro-batches, with no ordering guarantee.

        Batches are split on file boundaries, so the table is scanned only once.
        """
        record_schema = self.data.table(table_name).structure.record_schema
        schema = StructType(
            [record_schema[name] for name in columns or record_schema.names]
        )
        return self.data.stream_in_steps(table_name, STEPS, self.checkpoint(), schema)

    def arrivals_in_steps(self) -> DataFrame:
        """Stream `inbound_readings` in `STEPS` micro-batches."""
        return self.data.stream_in_steps("inbound_readings", STEPS, self.checkpoint())


def build_arrival_structure(
    *columns: str, partition_count: int = 16, placement: str = "hash"
) -> Structure:
    """Build a structure keyed on `device_id` from `inbound_readings` columns (all by default)."""
    inbound_schema = StructType.fromDDL(SCHEMAS["inbound_readings"])
    projected_schema = StructType(
        [inbound_schema[name] for name in columns or inbound_schema.names]
    )
    return Structure(projected_schema, "device_id", partition_count, placement)
