"""Count and select records by position without shuffling them.

Offsets have gaps, so offset arithmetic cannot locate "the next 500 records". Instead, records
are counted per block of offsets, and a boundary inside a block is resolved using that block's
bitmap. Counts and bitmaps are both pre-aggregated during the scan, which reduces a trillion
records to about thirty million rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lead,
    least,
    lit,
    sequence,
    shiftright,
)

from tailrace.functions.arithmetic import int_div
from tailrace.functions.positions import (
    MAX_OFFSET,
    OFFSET,
    PARTITION,
    Cursor,
    SavedCursor,
    after,
    between,
    collect_cursor,
)
from tailrace.plans.skew import find_groups, bloom_prefilter, salted_join
from tailrace.session import get_max_broadcast_rows, get_hot_group_threshold

# Matches the bitmap size used by Spark's bitmap functions.
BLOCK_BITS = 15
BLOCK_SIZE = 1 << BLOCK_BITS
BLOCK = "_block"

# A broadcast block mask takes about as much memory as this many narrow rows.
ROWS_PER_MASK = 128


def offset_block(offset_col: str = OFFSET) -> Column:
    """Return the ID of the block of `BLOCK_SIZE` consecutive offsets containing `offset_col`."""
    return shiftright(offset_col, BLOCK_BITS)


def build_offset_bitmaps(positions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Build a `bitmap` for each group and non-empty block, with one bit set per offset."""
    blocks = positions.groupBy(*group_cols, offset_block().alias(BLOCK))
    return blocks.agg(
        expr(f"bitmap_construct_agg({_bit_index_sql(OFFSET)})").alias("bitmap")
    )


def find_page_end_cursors(
    records: DataFrame, page_size: int, max_pages: int
) -> list[Cursor]:
    """Return end cursors for the first `max_pages` pages of `page_size` records per partition.

    Planning takes at most two passes and collects at most `max_pages` rows per partition.
    A page's cursor omits partitions that were exhausted by earlier pages.
    """
    first_page = int_div(col("earlier"), page_size)
    fills_page = int_div(expr("earlier + records"), page_size) > first_page
    blocks = _compute_block_stats(records).filter(
        (first_page < max_pages) & (fills_page | col("is_last"))
    )
    spark = records.sparkSession
    boundary_blocks = [
        block.asDict() for block in blocks.take(get_max_broadcast_rows(spark) + 1)
    ]
    if len(boundary_blocks) <= get_max_broadcast_rows(spark):
        if all(
            b["is_last"] and b["earlier"] + b["records"] <= page_size
            for b in boundary_blocks
        ):
            end_cursor = {
                block[PARTITION]: block["highest"] for block in boundary_blocks
            }
            return [end_cursor] if end_cursor else []
        blocks = broadcast(
            spark.createDataFrame(pa.Table.from_pylist(boundary_blocks), blocks.schema)
        )

    boundary_records = records.withColumn(BLOCK, offset_block()).join(
        blocks, [PARTITION, BLOCK]
    )
    bitmaps = build_offset_bitmaps(
        boundary_records, [PARTITION, "earlier", "records", "is_last"]
    )
    page_ranges = _split_blocks_by_page(bitmaps, page_size, max_pages).filter(
        "ends_page"
    )
    end_cursors: dict[int, Cursor] = {}
    for page, partition_id, last_offset in page_ranges.select(
        "page", PARTITION, "last_offset"
    ).collect():
        end_cursors.setdefault(page, {})[partition_id] = last_offset
    return [end_cursors[page] for page in sorted(end_cursors)]


def find_nearby_page_end(
    records: DataFrame, cursor: SavedCursor, page_size: int
) -> Cursor:
    """Return the next page's end cursor for partitions that fill it within a bounded lookahead.

    Ranks only as many offsets after `cursor` as fit in one task; Parquet pushdown skips the rest.
    """
    lookahead = get_hot_group_threshold(records.sparkSession)
    if page_size > lookahead:
        return {}
    limits = {
        partition_id: min(offset + lookahead, MAX_OFFSET)
        for partition_id, offset in cursor.items()
        if offset
    }
    candidates = records.filter(
        after(cursor) & (between({}, limits) | (col(OFFSET) <= lookahead))
    )
    row_number = F.row_number().over(Window.partitionBy(PARTITION).orderBy(OFFSET))
    return collect_cursor(
        candidates.withColumn("_place", row_number).filter(col("_place") == page_size)
    )


def with_page_number(
    records: DataFrame, page_size: int, output_col: str, max_blocks: int
) -> DataFrame:
    """Add `output_col` with each record's zero-based page number within its partition.

    `max_blocks` is an upper bound on the number of non-empty blocks. If it is small, only the
    index is shuffled.
    """
    join_keys = [PARTITION, BLOCK]
    blocks = build_offset_bitmaps(records, [PARTITION]).join(
        _compute_block_stats(records), join_keys
    )
    page_ranges = _split_blocks_by_page(blocks, page_size).selectExpr(
        *join_keys,
        f"page AS `{output_col}`",
        "first_offset AS _first",
        "last_offset AS _last",
    )
    if max_blocks * (2 + BLOCK_SIZE // page_size) <= get_max_broadcast_rows(
        records.sparkSession
    ):
        page_ranges = broadcast(page_ranges)
    joined = records.withColumn(BLOCK, offset_block()).join(page_ranges, join_keys)
    return joined.filter(f"{OFFSET} BETWEEN _first AND _last").select(
        *records.columns, output_col
    )


def count_offsets_above(
    cursors: DataFrame,
    positions: DataFrame,
    group_cols: Sequence[str],
    cursor_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the count of the group's `positions` strictly above `cursor_col`.

    Each row of `cursors` looks up one block, so cost scales with the sum of the input sizes
    rather than their product. Also adds the group's maximum offset as `end_offset`.
    """
    join_keys = [*group_cols, BLOCK]
    cursor_blocks = cursors.withColumn(BLOCK, offset_block(cursor_col))
    offsets = positions.select(*group_cols, offset_block().alias(BLOCK), OFFSET)
    group_window = Window.partitionBy(*group_cols)
    counts = (
        offsets.unionByName(cursor_blocks.select(*join_keys), allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(
            F.sum(count(OFFSET))
            .over(group_window.orderBy(desc(BLOCK)))
            .alias("_onward"),
            F.max(F.max(OFFSET)).over(group_window).alias("end_offset"),
        )
    )
    blocks = counts.join(
        build_offset_bitmaps(
            bloom_prefilter(offsets, cursor_blocks, join_keys), group_cols
        ),
        join_keys,
        "left",
    )
    count_above = expr(
        f"_onward - coalesce({_bitmap_rank_sql(_bit_index_sql(cursor_col))}, 0)"
    )
    joined = salted_join(cursor_blocks, blocks, find_groups(cursor_blocks, join_keys))
    return joined.select(*cursors.columns, "end_offset", count_above.alias(output_col))


def exclude_offsets(
    records: DataFrame, bitmaps: DataFrame, group_cols: Sequence[str], num_blocks: int
) -> DataFrame:
    """Return the records whose offsets are not set in `bitmaps`, which has `num_blocks` rows.

    Unlike an anti-join by key, this avoids skew and keeps adjacent records together.
    """
    mask = expr(
        f"transform(sequence(0, {BLOCK_SIZE // 8 - 1}), n -> smallint({_bitmap_byte_sql('n')}))"
    )
    masks = bitmaps.select(*group_cols, BLOCK, mask.alias("_mask"))
    if num_blocks * ROWS_PER_MASK <= get_max_broadcast_rows(records.sparkSession):
        masks = broadcast(masks)
    is_set = f"getbit(_mask[shiftright({_bit_index_sql(OFFSET)}, 3)], {_bit_index_sql(OFFSET)} & 7) <=> 1"
    masked = records.withColumn(BLOCK, offset_block()).join(
        masks, [*group_cols, BLOCK], "left"
    )
    return masked.filter(f"NOT ({is_set})").select(*records.columns)


def _compute_block_stats(records: DataFrame) -> DataFrame:
    """Compute each block's record count, maximum offset and preceding record count per partition."""
    blocks = records.groupBy(PARTITION, offset_block().alias(BLOCK)).agg(
        count("*").alias("records"), F.max(OFFSET).alias("highest")
    )
    window = Window.partitionBy(PARTITION).orderBy(BLOCK)
    return blocks.select(
        "*",
        (F.sum("records").over(window) - col("records")).alias("earlier"),
        lead(BLOCK).over(window).isNull().alias("is_last"),
    )


def _split_blocks_by_page(
    blocks: DataFrame, page_size: int, max_pages: int | None = None
) -> DataFrame:
    """Explode blocks with counts and bitmaps into one offset range per block and `page`."""
    first_page = int_div(col("earlier"), page_size)
    last_page = int_div(expr("earlier + records - 1"), page_size)
    if max_pages is not None:
        last_page = least(last_page, lit(max_pages - 1))
    count_before_page = f"page * {page_size} - earlier"
    count_through_page = f"(page + 1) * {page_size} - earlier"
    return blocks.withColumn(
        "page", explode(sequence(first_page, last_page))
    ).selectExpr(
        PARTITION,
        BLOCK,
        "page",
        f"{_nth_offset_sql(f'greatest({count_before_page}, 0) + 1')} AS first_offset",
        f"{_nth_offset_sql(f'least({count_through_page}, records)')} AS last_offset",
        f"is_last OR {count_through_page} <= records AS ends_page",
    )


def _bit_index_sql(offset_col: str) -> str:
    """Return SQL for an offset's bit index within its block."""
    return f"int(`{offset_col}` & {BLOCK_SIZE - 1})"


def _bitmap_byte_sql(byte_index: str) -> str:
    """Return SQL that reads one byte of `bitmap` as an integer."""
    return f"int(conv(hex(substring(bitmap, {byte_index} + 1, 1)), 16, 10))"


def _bitmap_rank_sql(bit_index: str) -> str:
    """Return SQL that counts the set bits in `bitmap` up to and including `bit_index`."""
    whole_bytes = f"shiftright({bit_index}, 3)"
    last_byte_count = f"bit_count({_bitmap_byte_sql(whole_bytes)} & (shiftleft(2, ({bit_index}) & 7) - 1))"
    return f"(bitmap_count(substring(bitmap, 1, {whole_bytes})) + {last_byte_count})"


def _nth_offset_sql(rank: str) -> str:
    """Return SQL that binary-searches a block for the offset with the given one-based `rank`."""
    steps = ", ".join(str(BLOCK_SIZE >> shift) for shift in range(1, BLOCK_BITS + 1))
    is_below_rank = f"{_bitmap_rank_sql('low + step - 1')} < {rank}"
    bit_index = f"aggregate(array({steps}), 0, (low, step) -> if({is_below_rank}, low + step, low))"
    return f"{BLOCK} * {BLOCK_SIZE} + {bit_index}"
