"""Table lookup and creation by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tailrace.errors import UnknownTableError
from tailrace.functions.positions import union_table_positions
from tailrace.sources.folders import Folder
from tailrace.sources.structure import CATALOG_COLUMNS, Structure
from tailrace.sources.table import Table


class Store:
    """A folder of tables, addressed by name."""

    def __init__(self, spark: SparkSession, root: object):
        self.spark = spark
        self.root = Folder(spark, root)
        self._handles: dict[str, Table] = {}

    def table(self, name: str) -> Table:
        """Return the named table. Raises `UnknownTableError` if it is not declared."""
        table = self._handle(name)
        if not table.exists():
            raise UnknownTableError(f"no table {name!r} is declared in {self.root}")
        return table

    def declare(self, name: str, structure: Structure) -> Table:
        """Create an empty table. Idempotent when called with the same structure."""
        table = self._handle(name)
        table.declare(structure)
        return table

    def table_names(self) -> list[str]:
        """Return the sorted names of the declared tables."""
        return [name for name in self.root.names() if Table(self.root / name).exists()]

    def catalog(self) -> DataFrame:
        """Return the table definitions as a DataFrame, for operators that take a `catalog`."""

        def to_catalog_row(name: str) -> tuple:
            structure = self.table(name).structure
            column_defs = [
                (column.name, column.dataType.simpleString())
                for column in structure.columns
            ]
            return name, structure.key_column, structure.partition_count, column_defs

        return self.spark.createDataFrame(
            map(to_catalog_row, self.table_names()), CATALOG_COLUMNS
        )

    def positions(self) -> DataFrame:
        """Return the positions of all records, labelled with `table_name`."""
        return union_table_positions(
            {name: self.table(name).read() for name in self.table_names()}
        )

    def _handle(self, name: str) -> Table:
        if not name.isidentifier() or name.startswith("_"):
            raise UnknownTableError(f"{name!r} cannot be the name of a table")
        return self._handles.setdefault(name, Table(self.root / name))
