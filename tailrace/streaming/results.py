"""Result tables that are updated incrementally with each batch, with no limit on lateness.

Spark's stateful operators either evict state older than a watermark or keep it indefinitely on
the executors, and they process a hot key in a single task. Here each batch is pre-aggregated
into a summary, and those summaries make up the stored table.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tailrace.sources.folders import StagingFolder, Folder, empty_dataframe

SMALL_TABLE_BYTES = 64 * 1024 * 1024
MAX_DELTAS = 64


class ResultTable(ABC):
    """A persisted aggregate of all records merged so far.

    A small table is rewritten on every batch. A large table stores batches as deltas, which are
    merged on read, and is compacted only when the deltas reach the size of the base or their
    count reaches `MAX_DELTAS`. Each batch is published atomically, and replays are skipped.
    """

    def __init__(self, folder: Folder, source_schema: StructType):
        self._folder = folder
        self._source = source_schema
        self._own_parts: dict[str, StagingFolder] = {}

    @abstractmethod
    def summarise(self, records: DataFrame) -> DataFrame:
        """Pre-aggregate one batch of records into summary rows for `combine`."""

    @abstractmethod
    def combine(self, summaries: DataFrame) -> DataFrame:
        """Merge summaries into one with the same columns. Must be associative and commutative."""

    def finish(self, summary: DataFrame) -> DataFrame:
        """Convert the combined summary into the final result returned by `read`."""
        return summary

    def has_batch(self, batch_no: int) -> bool:
        """Return whether the batch has already been merged."""
        return any(int(part.split("-")[1]) >= batch_no for part in self._live_parts())

    def merge(self, records: DataFrame, batch_no: int) -> None:
        """Merge one batch into the table. Batch numbers must be increasing."""
        if self.has_batch(batch_no):
            return
        parts = self._live_parts()
        summary = self.summarise(records)
        part_type = "base" if self._is_time_to_rewrite(parts) else "delta"
        if parts and part_type == "base":
            summary = summary.unionByName(self._read_parts(parts))
        part_name = f"batch-{batch_no:010d}-{part_type}"
        with self._folder.draft() as staging:
            self.combine(summary).write.parquet(staging.path)
            if staging.publish(self._folder / part_name):
                self._own_parts[part_name] = staging
        # Retain the previous version, since readers may still be using it.
        for stale_part in self._own_parts.keys() - {*parts, part_name}:
            self._own_parts.pop(stale_part).remove()

    def read(self) -> DataFrame:
        """Return the result for all batches merged so far."""
        parts = self._live_parts()
        summaries = self._read_parts(parts)
        return self.finish(self.combine(summaries) if len(parts) > 1 else summaries)

    def read_stored(self) -> DataFrame:
        """Return the stored summaries without merging them, for use with `combine`."""
        return self._read_parts(self._live_parts())

    def _live_parts(self) -> list[str]:
        """Return the names of the latest base and the deltas written after it."""
        parts = self._folder.names("batch-")
        base_indices = [
            index for index, part in enumerate(parts) if part.endswith("base")
        ]
        return parts[base_indices[-1] :] if base_indices else []

    def _is_time_to_rewrite(self, parts: list[str]) -> bool:
        if not parts or len(parts) > MAX_DELTAS:
            return True
        base_size, *delta_sizes = ((self._folder / part).size() for part in parts)
        return base_size <= max(SMALL_TABLE_BYTES, sum(delta_sizes))

    def _read_parts(self, parts: list[str]) -> DataFrame:
        if not parts:
            return empty_dataframe(self._folder.spark, self._stored_schema)
        reader = self._folder.spark.read.schema(self._stored_schema)
        return reader.parquet(*(f"{self._folder}/{part}" for part in parts))

    @cached_property
    def _stored_schema(self) -> StructType:
        return self.combine(
            self.summarise(empty_dataframe(self._folder.spark, self._source))
        ).schema
