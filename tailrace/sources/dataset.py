"""Read-only access to a store that was exported as one Parquet file or folder per table.

Besides the stored tables, a dataset contains a catalog (`store_tables`) and plain tables
describing its readers and writers. Stored tables are read and tailed in place.
"""

from __future__ import annotations

import math
import posixpath
from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import IntegralType, StructType

from tailrace.errors import UnknownTableError, require_positive
from tailrace.functions.positions import (
    PARTITION,
    Cursor,
    SavedCursor,
    after,
    collect_cursor,
    union_table_positions,
)
from tailrace.session import get_max_batch_bytes
from tailrace.sources.folders import Folder
from tailrace.sources.structure import CATALOG_COLUMNS, Structure

MAX_TABLES = 10_000
MIN_ROWS_PER_FILE = 30_000
STEPS_FILE = "_steps.json"
STORED_TABLES = ("reading_log", "device_log", "device_mirror")

ENVELOPE_COLUMNS = "record_key string, partition_code int, record_offset bigint"
READING_COLUMNS = (
    "reading_id bigint, device_id bigint, taken_at timestamp_ntz, metric string, "
    "amount decimal(18,4), status string, note string"
)
DEVICE_COLUMNS = (
    "change_id bigint, device_id bigint, changed_at timestamp_ntz, site string, "
    "firmware string, retired boolean"
)

SCHEMAS = {
    "store_tables": CATALOG_COLUMNS,
    "reading_log": f"{ENVELOPE_COLUMNS}, {READING_COLUMNS}",
    "device_log": f"{ENVELOPE_COLUMNS}, {DEVICE_COLUMNS}",
    "device_mirror": f"{ENVELOPE_COLUMNS}, {DEVICE_COLUMNS}",
    "readers": "reader string, table_name string, read_count int, holds_data boolean",
    "reader_cursors": "reader string, partition_code int, record_offset bigint",
    "reader_checkpoints": "checkpoint_id bigint, reader string, saved_at timestamp_ntz, "
    "completed boolean, entries array<string>",
    "writers": "writer_id bigint, opened_at timestamp_ntz, insert_columns array<string>, "
    "flush_count int, flush_ms bigint",
    "inbound_readings": "arrival_id bigint, writer_id bigint, arrived_at timestamp_ntz, "
    + READING_COLUMNS,
    "writer_buffers": "snapshot_id bigint, slot int, writer_id bigint, saved_at timestamp_ntz, "
    + READING_COLUMNS,
    "insert_batches": "batch_id bigint, table_name string, sent_at timestamp_ntz, "
    "column_names array<string>, row_cells array<array<string>>",
}


@dataclass(frozen=True)
class ExportedTable:
    """A stored table exported as plain Parquet, with no guaranteed row order."""

    files: Folder
    structure: Structure
    number = 0

    def snapshot(self) -> ExportedTable:
        """Return the table itself, since it has no commits."""
        return self

    def read(self) -> DataFrame:
        """Read all records."""
        return self.files.read(self.structure.record_schema)

    def read_stream(
        self, as_of: int, cursor: SavedCursor, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Stream the records after `cursor` from the table's existing and new files."""
        stream_df = _stream_files(self.files, self.structure.record_schema)
        return stream_df.filter(after(cursor, partitions))

    def news(self) -> DataFrame:
        """Return a stream that triggers a micro-batch for existing files, then for new ones."""
        return _stream_files(self.files, self.structure.record_schema)

    def backlog(self, cursor: Cursor) -> int:
        """Return the largest per-partition count of records after `cursor`."""
        counts_df = self.read().filter(after(cursor)).groupBy(PARTITION).count()
        return counts_df.agg(F.max("count")).first()[0] or 0


class Dataset:
    """The tables under one folder, each named `<name>.parquet`."""

    def __init__(self, spark: SparkSession, root: object):
        self.spark = spark
        self.root = Folder(spark, root)

    def rows(self, name: str) -> DataFrame:
        """Read any table in the dataset as a batch DataFrame."""
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self._files(name).path)

    def stream(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Stream any table in the dataset, in micro-batches capped by `get_max_batch_bytes`."""
        schema = schema or StructType.fromDDL(SCHEMAS[name])
        return _stream_files(
            self._files(name),
            schema,
            maxBytesPerTrigger=get_max_batch_bytes(self.spark),
        )

    def stream_in_steps(
        self,
        name: str,
        num_batches: int,
        checkpoint: object,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Like `stream`, but spread existing rows over about `num_batches` micro-batches or more.

        A file stream reads whole files, so a table with too few files is split first. The split
        is published once under the query's `checkpoint`, so every restart sees the same files.
        """
        require_positive(steps=num_batches)
        files = self._files(name)
        schema = schema or StructType.fromDDL(SCHEMAS[name])
        split_folder = Folder(self.spark, checkpoint) / f"steps-{name}"
        if not split_folder.exists():
            with split_folder.parent.draft() as stage:
                stage.write_json(
                    STEPS_FILE, _plan_file_batches(files, schema, num_batches, stage)
                )
                stage.publish(split_folder)
        plan = split_folder.read_json(STEPS_FILE)
        stream = partial(
            _stream_files, schema=schema, maxFilesPerTrigger=plan["files_per_step"]
        )
        if not plan["split"]:
            return stream(files)
        if plan["split"] == [files.name]:
            return stream(split_folder)
        new_files_df = stream(files).filter(
            ~col("_metadata.file_name").isin(plan["split"])
        )
        return stream(split_folder).unionByName(new_files_df)

    def table(self, name: str) -> ExportedTable:
        """Return a table declared in the catalog. A table with no data files is empty."""
        if name not in self._declarations:
            raise UnknownTableError(f"no table {name!r} is declared in {self.root}")
        return ExportedTable(self._files(name), _structure(self._declarations[name]))

    def table_names(self) -> list[str]:
        """Return the sorted names of the declared tables."""
        return sorted(self._declarations)

    def catalog(self) -> DataFrame:
        """Return the table definitions as a DataFrame, for operators that take a `catalog`."""
        return self.rows("store_tables")

    def positions(self) -> DataFrame:
        """Return the positions of all stored records, labelled with `table_name`."""
        return union_table_positions({name: self.rows(name) for name in STORED_TABLES})

    def cursor(self, reader: str) -> Cursor:
        """Return the cursor saved by the caller of `reader`."""
        return collect_cursor(
            self.rows("reader_cursors").filter(col("reader") == reader)
        )

    @cached_property
    def _declarations(self) -> dict[str, Row]:
        catalog_rows = self.catalog().take(MAX_TABLES + 1)
        if len(catalog_rows) > MAX_TABLES:
            raise ValueError(f"the catalog declares more than {MAX_TABLES} tables")
        return {row.table_name: row for row in catalog_rows}

    def _files(self, name: str) -> Folder:
        return self.root / f"{name}.parquet"


def _structure(catalog_row: Row) -> Structure:
    schema = StructType.fromDDL(
        ", ".join(
            f"`{column.name}` {column.data_type}" for column in catalog_row.column_defs
        )
    )
    has_integer_key = isinstance(schema[catalog_row.key_column].dataType, IntegralType)
    placement = "modulo" if has_integer_key else "hash"
    return Structure(
        schema, catalog_row.key_column, catalog_row.partition_count, placement
    )


def _plan_file_batches(
    files: Folder, schema: StructType, num_batches: int, stage: Folder
) -> dict:
    """Plan the micro-batches, splitting the input files into `stage` if there are too few.

    Returns the names of the files that were split and the number of files per micro-batch.
    """
    df = files.read(schema)
    file_names = [posixpath.basename(path) for path in df.inputFiles()]
    split, count = [], len(file_names)
    if 0 < count < num_batches:
        files = stage
        split = file_names
        count = _split_into_files(df, stage, num_batches)
    limit = count * get_max_batch_bytes(files.spark) // files.size() if count else 1
    return {
        "split": split,
        "files_per_step": max(1, min(math.ceil(count / num_batches), limit)),
    }


def _split_into_files(df: DataFrame, target: Folder, num_batches: int) -> int:
    """Write `df` as multiple files and return the file count.

    Each micro-batch gets at least one file, and at most one per core.
    """
    rows_per_batch = math.ceil(df.count() / num_batches)
    cores = df.sparkSession.sparkContext.defaultParallelism
    files_per_batch = max(1, min(cores, rows_per_batch // MIN_ROWS_PER_FILE))
    rows_per_file = math.ceil(rows_per_batch / files_per_batch)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(target.path)
    return len(target.names("part-"))


def _stream_files(files: Folder, schema: StructType, **options: int) -> DataFrame:
    """Stream Parquet via a glob, which Spark needs for a single file or a path not yet created."""
    pattern = f"{files.parent}/{{{files.name}}}"
    return files.spark.readStream.schema(schema).options(**options).parquet(pattern)
