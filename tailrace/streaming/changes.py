"""Detect value changes per key in offset order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import StructType

from tailrace.functions.positions import ENVELOPE, KEY, OFFSET, PARTITION
from tailrace.plans.offset_index import offset_block
from tailrace.plans.skew import find_groups, bloom_prefilter
from tailrace.plans.windows import SplitWindow, highest
from tailrace.sources.feed import Feed
from tailrace.sources.folders import Folder
from tailrace.streaming.results import ResultTable

# Ordering is only guaranteed within a partition, so each key is tracked per partition.
SERIES = [KEY, PARTITION]


class ValueChanges:
    """A `Reader` consumer that appends a row whenever `column` changes, ignoring nulls.

    The latest value of each series is persisted between fetches, so results do not depend on
    fetch boundaries or restarts.
    """

    def __init__(self, folder: Folder, source_schema: StructType, column: str):
        self._folder = folder
        self._column = column
        state_schema = StructType([source_schema[name] for name in (*ENVELOPE, column)])
        self._last = _LatestValuePerSeries(folder / "last", state_schema)
        change_schema = StructType(list(state_schema)).add(
            f"previous_{column}", source_schema[column].dataType
        )
        self._changes = Feed(
            folder / "changes", change_schema.add("previous_offset", "long")
        )

    def write(self, records: DataFrame, fetch_no: int) -> None:
        """Process the next fetch, writing its changes before updating the latest values."""
        values_df = records.select(*ENVELOPE, self._column).filter(
            col(self._column).isNotNull()
        )
        with self._folder.holding(values_df) as materialized_df:
            if not self._changes.has_batch(fetch_no):
                self._changes.write(
                    self._changes_in(materialized_df, fetch_no), fetch_no
                )
            self._last.merge(materialized_df, fetch_no)

    def read(self) -> DataFrame:
        """Return all changes so far, each with the previous value and its offset."""
        return self._changes.read()

    def _changes_in(self, values_df: DataFrame, fetch_no: int) -> DataFrame:
        window = SplitWindow(find_groups(values_df, SERIES), [OFFSET], offset_block())
        if fetch_no > 0:
            # A value from an earlier fetch sorts first in its series, so it never counts as a change.
            values_df = values_df.unionByName(
                bloom_prefilter(self._last.read(), values_df, SERIES)
            )
        previous = highest(struct(OFFSET, self._column)).before()
        previous_value = col("previous")[self._column]
        return (
            window.running(values_df, previous=previous)
            .filter(col(self._column) != previous_value)
            .select(
                *values_df.columns,
                previous_value.alias(f"previous_{self._column}"),
                col("previous")[OFFSET].alias("previous_offset"),
            )
        )


class _LatestValuePerSeries(ResultTable):
    def summarise(self, records: DataFrame) -> DataFrame:
        return records

    def combine(self, summaries: DataFrame) -> DataFrame:
        value_columns = [name for name in summaries.columns if name not in SERIES]
        return summaries.groupBy(*SERIES).agg(
            *(max_by(name, OFFSET).alias(name) for name in value_columns)
        )
