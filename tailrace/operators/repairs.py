"""Recover a table's missing records from writer buffers, its quarantine or the table it mirrors."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by, struct, when

from tailrace.functions.positions import KEY, PARTITION, POSITION
from tailrace.operators.inserts import Receipt, insert
from tailrace.operators.versions import get_latest_records
from tailrace.plans.skew import bloom_prefilter
from tailrace.sources.folders import Folder
from tailrace.sources.table import REFUSAL, REPLAYER, Table


def find_new_payloads(
    df: DataFrame, stored: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the distinct payloads in `df` that are not in `stored`, using null-safe equality.

    Both sides go through one aggregation, so duplicates are combined before the shuffle.
    """
    existing = bloom_prefilter(stored, df, columns).select(
        *columns, lit(True).alias("_stored")
    )
    incoming = df.select(*columns, lit(False).alias("_stored"))
    merged = (
        existing.unionByName(incoming)
        .groupBy(*columns)
        .agg(F.max("_stored").alias("_stored"))
    )
    return merged.filter(~col("_stored")).drop("_stored")


def find_lost_rows(
    buffers: DataFrame, stored: DataFrame, id_column: str, key_column: str
) -> DataFrame:
    """Return the latest buffered row for each ID that is missing from `stored`.

    All snapshots are checked, because a row flushed from a buffer may still have been lost in
    transit. Rows with a null ID or key are returned too, with a `_refusal`.
    """
    reason = when(col(id_column).isNull(), "null_id").when(
        col(key_column).isNull(), "null_key"
    )
    validated = buffers.withColumn(REFUSAL, reason)
    accepted = validated.filter(col(REFUSAL).isNull())
    latest = max_by(struct(*validated.columns), struct("snapshot_id", "slot"))
    stored_ids = bloom_prefilter(
        stored.select(id_column), accepted, [id_column]
    ).distinct()
    lost = (
        accepted.groupBy(id_column)
        .agg(latest.alias("_row"))
        .join(stored_ids, id_column, "left_anti")
    )
    return lost.select("_row.*").unionByName(validated.filter(col(REFUSAL).isNotNull()))


def recover_buffers(
    table: Table, buffers: DataFrame, id_column: str, log_dir: Folder
) -> DataFrame:
    """Append the rows from `find_lost_rows` and return the new records with their source buffer.

    The rows are first saved to `log_dir` as an audit trail. A rerun adds no records.
    """
    lost = log_dir.save(
        find_lost_rows(buffers, table.read(), id_column, table.structure.key_column)
    )
    receipt = insert(table, lost, order_by=["snapshot_id", "slot"])
    origins = lost.filter(col(REFUSAL).isNull()).select(
        id_column, "writer_id", "snapshot_id"
    )
    return table.read().filter(receipt.covers()).join(origins, id_column)


def resubmit_quarantine(
    table: Table, fix_rows: Callable[[DataFrame], DataFrame]
) -> Receipt:
    """Replay the quarantined rows into the table after correcting them with `fix_rows`.

    A single commit removes them from quarantine and stores them, so none is inserted twice. If two
    replays overlap, only the first to finish takes effect. Rows that are rejected again stay in
    quarantine, with the changes made by `fix_rows`.
    """
    snapshot = table.snapshot()
    if not snapshot.quarantined:
        return Receipt()
    df = fix_rows(snapshot.read_quarantine().drop(REFUSAL))
    first_batch = snapshot.writers.get(REPLAYER, 0) + 1
    return insert(
        table, df, writer=REPLAYER, first_batch_no=first_batch, batch_no=snapshot.number
    )


def find_mirror_differences(
    source: DataFrame, mirror: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the payloads whose counts differ between the two tables, regardless of position."""
    combined = source.select(*columns, lit(True).alias("_in_source")).unionByName(
        mirror.select(*columns, lit(False).alias("_in_source"))
    )
    counts = combined.groupBy(*columns).agg(
        count_if("_in_source").alias("source_copies"),
        count_if(~col("_in_source")).alias("mirror_copies"),
    )
    expected = col("source_copies")
    actual = col("mirror_copies")
    status = (
        when(actual == 0, "missing")
        .when(expected == 0, "foreign")
        .when(actual > expected, "surplus")
        .otherwise("short")
    )
    return counts.filter(expected != actual).withColumn("verdict", status)


def plan_mirror_repairs(
    source: DataFrame, mirror: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the latest source version of each key that is `absent` or `stale` in the mirror.

    A stale key's repair targets the partition of its latest mirrored record. That may not be the
    key's default partition, but only there is the repair guaranteed to get the highest offset.
    """

    def get_latest_payloads(records: DataFrame, name: str) -> DataFrame:
        return get_latest_records(
            records.select(KEY, *POSITION, struct(*columns).alias(name))
        )

    expected = get_latest_payloads(source, "wanted").drop(*POSITION)
    joined = expected.join(get_latest_payloads(mirror, "found"), KEY, "left")
    reason = when(col("found").isNull(), "absent").otherwise("stale")
    mismatched = joined.filter(~col("wanted").eqNullSafe(col("found")))
    return mismatched.select(KEY, PARTITION, reason.alias("reason"), "wanted.*")


def repair(mirror: Table, source: DataFrame, log_dir: Folder) -> DataFrame:
    """Append the rows from `plan_mirror_repairs` and return the new records with their `reason`.

    The repairs are first saved to `log_dir`. Existing records are kept, and a rerun adds none.
    """
    repairs = log_dir.save(
        plan_mirror_repairs(source, mirror.read(), mirror.structure.columns.names)
    )
    receipt = insert(mirror, repairs, keep_placement=True)
    return (
        mirror.read().filter(receipt.covers()).join(repairs.select(KEY, "reason"), KEY)
    )
