"""Data quality checks for missing, misplaced and duplicate records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from tailrace.functions.positions import KEY, OFFSET, PARTITION, POSITION
from tailrace.plans.offset_index import offset_block
from tailrace.plans.skew import find_groups, bloom_prefilter
from tailrace.plans.windows import SplitWindow, highest, lowest, total
from tailrace.sources.folders import new_scratch_folder
from tailrace.sources.structure import Structure


def find_offset_gaps(
    positions: DataFrame, group_columns: Sequence[str] = (PARTITION,)
) -> DataFrame:
    """Return one row per range of missing offsets between consecutive records in a group.

    Offsets are first packed into 64-bit bitmaps and decoded as contiguous runs, so that
    only about one row in 64 is shuffled and sorted.
    """
    bitmaps = positions.groupBy(
        *group_columns, expr(f"{OFFSET} - {OFFSET} % 64").alias("base")
    ).agg(expr(f"bit_or(shiftleft(1L, int({OFFSET} % 64)))").alias("word"))

    def decode_offsets(mask_expr: str, bit_if_full: int) -> Column:
        set_bits = f"filter(sequence(0, 63), bit -> getbit({mask_expr}, bit) = 1)"
        return expr(
            f"transform(if(word = -1, array({bit_if_full}), {set_bits}), bit -> base + bit)"
        )

    run_starts = decode_offsets("word & ~shiftleft(word, 1)", 0)
    run_ends = decode_offsets("word & ~shiftrightunsigned(word, 1)", 63)
    runs = bitmaps.select(
        *group_columns, inline(arrays_zip(run_starts, run_ends)).alias("first", "last")
    )
    window = SplitWindow(
        find_groups(positions, group_columns), ["first"], offset_block("first")
    )
    return (
        window.running(runs, previous=highest(col("last")).before())
        .selectExpr(*group_columns, "previous + 1 AS gap_start", "first - 1 AS gap_end")
        .withColumn("missing", expr("gap_end - gap_start + 1"))
        .filter("missing > 0")
    )


def find_misplaced_records(records: DataFrame, structure: Structure) -> DataFrame:
    """Return records whose key or partition differs from the one derived from the key column.

    Ordering is only guaranteed within a partition, so these records break per-key ordering.
    """
    key = col(structure.key_column).cast("string")
    expected = records.withColumns({"_stored_key": col(KEY), KEY: key}).select(
        col("_stored_key").alias(KEY),
        *POSITION,
        col(KEY).alias("expected_key"),
        structure.home_partition().alias("expected_partition"),
    )
    wrong_key = ~col(KEY).eqNullSafe(col("expected_key"))
    wrong_partition = ~col(PARTITION).eqNullSafe(col("expected_partition"))
    mismatch_type = (
        when(wrong_key & wrong_partition, "both")
        .when(wrong_key, "key")
        .when(wrong_partition, "partition")
    )
    return expected.withColumn("fault", mismatch_type).filter(
        wrong_key | wrong_partition
    )


def find_duplicate_records(
    records: DataFrame, payload_columns: Sequence[str]
) -> DataFrame:
    """Return records that match an earlier one in their partition on all `payload_columns`.

    Each row includes the `original_offset` and a 1-based `copy_no`. The comparison is null-safe.
    Payloads are first counted by hash, and only those with a duplicate hash are compared.
    """
    payloads = records.select(*POSITION, struct(*payload_columns).alias("_payload"))
    payloads = payloads.withColumn("_hash", xxhash64(PARTITION, "_payload"))
    counts = (
        payloads.groupBy("_hash").agg(count("*").alias("copies")).filter("copies > 1")
    )
    duplicate_hashes = new_scratch_folder(records.sparkSession, "repeated-hashes").save(
        counts
    )
    hash_groups = find_groups(duplicate_hashes, ["_hash"], weight=col("copies"))
    groups = replace(hash_groups, columns=[PARTITION, "_payload"])
    ranked = SplitWindow(groups, [OFFSET], offset_block()).running(
        bloom_prefilter(payloads, duplicate_hashes, ["_hash"]),
        original_offset=lowest(col(OFFSET)).before(),
        copy_no=total(lit(1)).before(),
    )
    return ranked.filter("copy_no > 0").select(
        *POSITION, "_payload.*", "original_offset", "copy_no"
    )
