"""Maintenance jobs that delete from or repair tables, using copies that preserve positions."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tailrace.functions.positions import BEGINNING, KEY, PARTITION, lookup_by_partition
from tailrace.jobs.workspace import DEVICE_PAYLOAD, READING_PAYLOAD, Workspace
from tailrace.operators.cursors import get_start_offsets, get_min_cursor
from tailrace.operators.maintenance import (
    build_deletion_report,
    drop_superseded,
    delete_keys,
    trim,
)
from tailrace.operators.repairs import recover_buffers, repair
from tailrace.operators.versions import get_deleted_keys
from tailrace.session import run_concurrently
from tailrace.sources.dataset import STORED_TABLES


def compact_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact `device_log` by dropping superseded versions that `registry` has already read.

    The latest record per key and partition is retained, and all cursors remain valid. Returns
    the compacted table.
    """
    workspace = Workspace(spark, data_dir, "compact_by_key")
    table = workspace.copy_of("device_log")
    table.discard(drop_superseded(table, workspace.data.cursor("registry")).replaced)
    return table.read()


def trim_consumed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reclaim space by deleting readings consumed by every reader with `holds_data` set.

    Returns one row per previously non-empty partition, with the trim offset, the removed and
    retained record counts, and the first remaining offset.
    """
    workspace = Workspace(spark, data_dir, "trim_consumed")
    retaining_readers = workspace.data.rows("readers").filter(
        "table_name = 'reading_log' AND holds_data"
    )
    start_offsets = get_start_offsets(
        retaining_readers,
        workspace.data.catalog(),
        workspace.data.rows("reader_cursors"),
    )
    min_cursor = get_min_cursor(start_offsets)
    table = workspace.copy_of("reading_log")
    trim_result = trim(table, min_cursor)
    table.discard(trim_result.replaced)
    safe_offset = lookup_by_partition(min_cursor, BEGINNING).alias("safe_offset")
    report = build_deletion_report(table, trim_result)
    return report.select(PARTITION, safe_offset, "removed", "kept", "first_offset")


def erase_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete retired devices from all stored tables and report the deletions per partition.

    Other records keep their positions, and deleted offsets are never reused. Returns the removed
    and retained record counts, the last remaining offset and the next offset to be assigned.
    """
    workspace = Workspace(spark, data_dir, "erase_keys")
    device_versions = workspace.data.rows("device_log")
    retired_keys = (workspace.folder / "erased_keys").save(
        get_deleted_keys(device_versions, "retired")
    )

    def delete_retired_keys(table_name: str) -> DataFrame:
        table = workspace.copy_of(table_name)
        delete_result = delete_keys(table, retired_keys)
        table.discard(delete_result.replaced)
        return build_deletion_report(table, delete_result).select(
            lit(table_name).alias("table_name"), "*"
        )

    reports = run_concurrently(
        spark, *(partial(delete_retired_keys, name) for name in STORED_TABLES)
    )
    return reduce(DataFrame.unionByName, reports).drop("first_offset")


def recover_buffered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append readings that were saved in writer buffers but never written to the log.

    Buffered rows without an ID or a key are quarantined. Returns the appended payloads, each
    with its source writer and snapshot.
    """
    workspace = Workspace(spark, data_dir, "recover_buffered_rows")
    table = workspace.copy_of("reading_log")
    buffers = workspace.data.rows("writer_buffers")
    recovered_df = recover_buffers(
        table, buffers, "reading_id", workspace.folder / "recovered"
    )
    return recovered_df.select(*READING_PAYLOAD, "writer_id", "snapshot_id")


def repair_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile `device_mirror` with the latest version of each device in `device_log`.

    Appends only the records needed. Returns them with a reason indicating whether the device
    was missing from the mirror or stale.
    """
    workspace = Workspace(spark, data_dir, "repair_mirror")
    mirror = workspace.copy_of("device_mirror")
    appended_df = repair(
        mirror, workspace.data.rows("device_log"), workspace.folder / "repairs"
    )
    return appended_df.select(KEY, "reason", *DEVICE_PAYLOAD)
