"""Read-only audit jobs that detect missing, misplaced, duplicate and late records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tailrace.functions.positions import POSITION
from tailrace.jobs.workspace import DEVICE_PAYLOAD, READING_PAYLOAD
from tailrace.operators.audits import (
    find_misplaced_records,
    find_offset_gaps,
    find_duplicate_records,
)
from tailrace.operators.catalog import TABLE_PARTITION
from tailrace.operators.profiles import count_by_lateness_band
from tailrace.operators.repairs import find_mirror_differences
from tailrace.sources.dataset import Dataset


def audit_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in all stored tables, which indicate lost or deleted records.

    Returns one row per gap within a partition, with its first offset, last offset and size.
    """
    return find_offset_gaps(Dataset(spark, data_dir).positions(), TABLE_PARTITION)


def audit_key_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose key or partition is inconsistent with their `device_id`.

    These break per-key ordering. Returns each reading with its expected key and partition, and
    which of the two is wrong.
    """
    table = Dataset(spark, data_dir).table("reading_log")
    return find_misplaced_records(table.read(), table.structure)


def find_resent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings caused by writer retries, and match each to its original.

    A duplicate has an identical payload in the same partition. Returns its position and id, the
    original's offset and its sequence number among the duplicates.
    """
    duplicates_df = find_duplicate_records(
        Dataset(spark, data_dir).rows("reading_log"), READING_PAYLOAD
    )
    return duplicates_df.select(*POSITION, "reading_id", "original_offset", "copy_no")


def reconcile_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, duplicate, modified or extra records in `device_mirror` versus `device_log`.

    Positions differ between the tables, so records are compared by payload. Returns the payloads
    whose counts differ, with both counts and the mismatch type.
    """
    dataset = Dataset(spark, data_dir)
    return find_mirror_differences(
        dataset.rows("device_log"), dataset.rows("device_mirror"), DEVICE_PAYLOAD
    )


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event-time lateness per partition, to decide how long consumers must wait.

    Lateness is how far a reading lags the maximum event time before it. Returns the reading count
    and maximum lateness per partition and lateness band, from in order to over a day late.
    """
    return count_by_lateness_band(
        Dataset(spark, data_dir).rows("reading_log"), "taken_at"
    )
