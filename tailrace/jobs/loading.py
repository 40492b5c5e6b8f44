"""Jobs that process raw insert batches, whose cells are unparsed strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tailrace.functions.positions import ENVELOPE
from tailrace.jobs.workspace import Workspace
from tailrace.operators.raw_batches import (
    validate_batches,
    merge_updates,
    parse_partial_updates,
)
from tailrace.operators.versions import get_latest_records
from tailrace.session import run_concurrently
from tailrace.sources.dataset import Dataset
from tailrace.sources.folders import empty_dataframe
from tailrace.sources.table import REFUSAL
from tailrace.streaming.loader import BatchLoader

LOAD_REPORT_SCHEMA = (
    "batch_id bigint, row_no int, table_name string, record_key string, "
    "amount decimal(18,4), taken_at timestamp_ntz, retired boolean"
)


def validate_insert_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw batch against the catalog to check that it can be inserted in full.

    This checks names, shape and keys, but not cell types. Returns one row per batch with its
    number of copies, its row count and its first validation error, or `ok`.
    """
    dataset = Dataset(spark, data_dir)
    return validate_batches(dataset.rows("insert_batches"), dataset.catalog())


def load_insert_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw batches into empty tables with the declared schemas, quarantining invalid rows.

    Returns each stored row with its lineage and a few typed columns, null if its table lacks them.
    """
    workspace = Workspace(spark, data_dir, "load_insert_batches")
    BatchLoader(workspace.data, workspace.store, workspace.checkpoint()).drain(
        workspace.data.stream("insert_batches")
    )
    report_df = empty_dataframe(spark, LOAD_REPORT_SCHEMA)
    for name in workspace.data.table_names():
        table_df = (
            workspace.store.table(name).read().withColumn("table_name", lit(name))
        )
        report_df = report_df.unionByName(table_df.to(report_df.schema))
    return report_df


def merge_partial_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge partial updates from raw `device_log` batches into each device's site and firmware.

    A batch overwrites only the columns it lists. Rows that cannot be applied are quarantined.
    """
    workspace = Workspace(spark, data_dir, "merge_partial_columns")
    setting_columns = ("site", "firmware")
    current_df = get_latest_records(
        workspace.data.rows("device_log").select(*ENVELOPE, *setting_columns)
    )
    batches_df = workspace.data.rows("insert_batches").filter(
        col("table_name") == "device_log"
    )
    updates_df = parse_partial_updates(batches_df, "device_id")
    merged_df, _ = run_concurrently(
        spark,
        lambda: (workspace.folder / "devices").save(
            merge_updates(current_df, updates_df, setting_columns)
        ),
        lambda: (workspace.folder / "quarantine").save(
            updates_df.filter(col(REFUSAL).isNotNull())
        ),
    )
    return merged_df
