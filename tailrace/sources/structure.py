"""Table definitions: schema, key column and partitioning strategy."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.types import (
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tailrace.errors import require_positive
from tailrace.functions.keys import key_bucket, modulo_bucket
from tailrace.functions.positions import (
    ENVELOPE,
    KEY,
    MAX_PARTITIONS,
    OFFSET,
    PARTITION,
)

CATALOG_COLUMNS = (
    "table_name string, key_column string, partition_count int, "
    "column_defs array<struct<name: string, data_type: string>>"
)

KEY_FIELD = StructField(KEY, StringType())
POSITION_FIELDS = (
    StructField(PARTITION, IntegerType()),
    StructField(OFFSET, LongType()),
)
SOURCE_FIELDS = (
    StructField("source_partition", IntegerType()),
    StructField("source_offset", LongType()),
)

# Inserting copied records in this order preserves ordering within each source partition.
SOURCE_ORDER = ("source_offset", "source_partition")


@dataclass(frozen=True)
class Structure:
    """A table's schema, key and partitioning.

    Attributes:
        columns: The payload columns, of any type that Parquet can store.
        key_column: The payload column whose string value becomes `record_key`. It may also be
            `record_key` itself, for tables whose rows inherit their key from another table.
        partition_count: The number of partitions, which are numbered from 0.
        placement: The partitioning strategy. `hash` hashes the string value of any key;
            `modulo` takes an integer key modulo the partition count.
    """

    columns: StructType
    key_column: str
    partition_count: int
    placement: Literal["hash", "modulo"] = "hash"

    def __post_init__(self) -> None:
        require_positive(partition_count=self.partition_count)
        if self.partition_count > MAX_PARTITIONS:
            raise ValueError(f"a table has at most {MAX_PARTITIONS} partitions")
        names = [name.lower() for name in self.columns.names]
        if len(set(names)) < len(names):
            raise ValueError(f"column names repeat: {self.columns.names}")
        if reserved := [
            name for name in names if name in ENVELOPE or name.startswith("_")
        ]:
            raise ValueError(f"reserved column names: {reserved}")
        if self.key_column not in self.writable.names:
            raise ValueError(f"the key column {self.key_column!r} is not declared")
        if self.placement not in ("hash", "modulo"):
            raise ValueError(f"unknown placement {self.placement!r}")
        key_type = self.writable[self.key_column].dataType
        if self.placement == "modulo" and not isinstance(key_type, IntegralType):
            raise ValueError("modulo placement needs a whole-number key")

    @property
    def record_schema(self) -> StructType:
        """The read schema: key and position columns, followed by the payload."""
        return StructType([KEY_FIELD, *POSITION_FIELDS, *self.columns])

    @property
    def writable(self) -> StructType:
        """The columns that a writer may supply."""
        return (
            StructType([KEY_FIELD, *self.columns])
            if self.key_column == KEY
            else self.columns
        )

    def home_partition(self) -> Column:
        """Return an expression that computes a record's target partition from its key."""
        if self.placement == "modulo":
            return modulo_bucket(self.key_column, self.partition_count)
        return key_bucket(self.partition_count)

    def check_insert_columns(self, names: Sequence[str]) -> None:
        """Raise `ValueError` if `names` has unknown or duplicate columns, or omits the key."""
        if unknown := [name for name in names if name not in self.writable.names]:
            raise ValueError(f"unknown insert columns: {unknown}")
        if len(set(names)) < len(names):
            raise ValueError(f"insert columns repeat: {list(names)}")
        if self.key_column not in names:
            raise ValueError(f"the insert columns omit the key {self.key_column!r}")

    def to_json(self) -> dict:
        """Serialize the table definition to a JSON-compatible dict."""
        return vars(self) | {"columns": self.columns.jsonValue()}

    @classmethod
    def from_json(cls, data: dict) -> Structure:
        """Deserialize a table definition produced by `to_json`."""
        return cls(**data | {"columns": StructType.fromJson(data["columns"])})


def with_source_position(schema: StructType) -> StructType:
    """Prepend the source partition and offset columns, for a table populated from another."""
    return StructType(
        [*SOURCE_FIELDS, *(c for c in schema if c.name not in SOURCE_ORDER)]
    )
