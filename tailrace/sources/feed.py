"""A plain Parquet table of numbered batches, each appended atomically and exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tailrace.session import get_max_batch_bytes
from tailrace.sources.folders import StagingFolder, Folder

BATCH = "_batch"
# A feed tracks this many of its most recently written batches and can only delete those.
MAX_TRACKED_BATCHES = 100


class Feed:
    """A minimal exactly-once streaming sink that needs no keys, positions or shuffle.

    `write` works with both `foreachBatch` and a `Reader`. Both replay a failed batch under its
    original number, and batch numbers that are already stored are skipped.
    """

    def __init__(self, folder: Folder, schema: StructType):
        self.folder = folder.create()
        self._schema = StructType(list(schema)).add(BATCH, "long")
        self._own_batches: dict[int, StagingFolder] = {}

    def write(self, df: DataFrame, batch_no: int) -> None:
        """Append `df` as batch `batch_no`, unless that batch already exists."""
        if self.has_batch(batch_no):
            return
        with self.folder.draft() as stage:
            self._store(df, stage)
            if stage.publish(self._batch_folder(batch_no)):
                self._own_batches[batch_no] = stage
        if len(self._own_batches) > MAX_TRACKED_BATCHES:
            del self._own_batches[min(self._own_batches)]

    def has_batch(self, batch_no: int) -> bool:
        """Return whether batch `batch_no` exists."""
        return self._batch_folder(batch_no).exists()

    def batch_numbers(self) -> list[int]:
        """Return the stored batch numbers in ascending order."""
        return [int(name.split("=")[1]) for name in self.folder.names(f"{BATCH}=")]

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those numbered below `before`."""
        df = self.read_numbered()
        return (df if before is None else df.filter(col(BATCH) < before)).drop(BATCH)

    def read_numbered(self) -> DataFrame:
        """Read all batches, with each row's batch number in the `BATCH` column."""
        return self.folder.read(self._schema)

    def read_batch(self, batch_no: int) -> DataFrame:
        """Read a single batch."""
        return self._batch_folder(batch_no).read(self._schema).drop(BATCH)

    def read_stream(self) -> DataFrame:
        """Stream existing and new batches, in micro-batches capped by `get_max_batch_bytes`."""
        spark = self.folder.spark
        reader = spark.readStream.schema(self._schema).options(
            maxBytesPerTrigger=get_max_batch_bytes(spark)
        )
        return reader.parquet(self.folder.path).drop(BATCH)

    def discard_before(self, batch_no: int) -> None:
        """Delete the batches before `batch_no` that were written by this instance."""
        for number in [number for number in self._own_batches if number < batch_no]:
            self._own_batches.pop(number).remove()

    def _store(self, df: DataFrame, stage: StagingFolder) -> None:
        df.write.parquet(stage.path)

    def _batch_folder(self, batch_no: int) -> Folder:
        return self.folder / f"{BATCH}={batch_no:010d}"
