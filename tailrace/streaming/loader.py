"""Load a stream of raw insert batches into their target tables."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tailrace.operators.raw_batches import (
    explode_batches,
    typed_rows,
    with_header_error,
)
from tailrace.plans.skew import bloom_prefilter
from tailrace.session import cached, run_concurrently
from tailrace.sources.dataset import SCHEMAS, Dataset
from tailrace.sources.feed import Feed
from tailrace.sources.folders import Folder
from tailrace.sources.store import Store
from tailrace.sources.table import REFUSAL
from tailrace.streaming import runs
from tailrace.streaming.sink import Sink

LINEAGE_COLUMNS = "batch_id bigint, row_no int"


class BatchLoader:
    """Loads raw batches into `store`, declaring its tables from the definitions in `catalog`.

    Every record keeps its source `batch_id` and `row_no` for lineage. Batches are deduplicated
    by `batch_id`, with no time limit. Invalid rows go to their table's quarantine, and batches
    with an invalid table or column list go to `refused_batches`.
    """

    def __init__(self, catalog: Dataset, store: Store, checkpoint: Folder):
        self._catalog = catalog
        self._checkpoint = checkpoint
        self._sinks: dict[str, Sink] = {}
        for name in catalog.table_names():
            structure = catalog.table(name).structure
            schema = StructType(
                [*structure.columns, *StructType.fromDDL(LINEAGE_COLUMNS)]
            )
            store.declare(name, replace(structure, columns=schema))
            self._sinks[name] = Sink(
                store,
                name,
                schema.names,
                checkpoint=checkpoint,
                order_by=["batch_id", "row_no"],
            )
        self._seen = Feed(checkpoint / "seen", StructType.fromDDL("batch_id bigint"))
        rejected_schema = StructType.fromDDL(
            f"{SCHEMAS['insert_batches']}, {REFUSAL} string"
        )
        self.refused_batches = Feed(checkpoint / "refused_batches", rejected_schema)

    def drain(self, batches: DataFrame) -> None:
        """Load all data currently available in the `batches` stream, then stop."""
        runs.drain(batches, self.write, self._checkpoint)

    def write(self, batches: DataFrame, micro_batch_no: int) -> None:
        """Idempotently load one micro-batch of raw insert batches."""
        new_batches = batches.dropDuplicates(["batch_id"])
        if micro_batch_no > 0:
            seen_ids = bloom_prefilter(
                self._seen.read(before=micro_batch_no), batches, ["batch_id"]
            )
            new_batches = new_batches.join(seen_ids, "batch_id", "left_anti")
        new_batches = with_header_error(new_batches, self._catalog.catalog())
        with self._checkpoint.holding(new_batches) as checked_df:
            valid_df = checked_df.filter(col(REFUSAL).isNull())
            rejected_df = checked_df.filter(col(REFUSAL).isNotNull()).drop("key_column")
            target_tables = [
                name for (name,) in valid_df.select("table_name").distinct().collect()
            ]
            run_concurrently(
                batches.sparkSession,
                partial(self.refused_batches.write, rejected_df, micro_batch_no),
                partial(
                    self._seen.write, checked_df.select("batch_id"), micro_batch_no
                ),
                *(
                    partial(self._load, name, valid_df, micro_batch_no)
                    for name in target_tables
                ),
            )

    def _load(self, table_name: str, valid_df: DataFrame, micro_batch_no: int) -> None:
        raw_df = explode_batches(valid_df.filter(col("table_name") == table_name))
        with cached(
            typed_rows(raw_df, self._catalog.table(table_name).structure.columns)
        ) as typed_df:
            self._sinks[table_name].write(typed_df, micro_batch_no)
