"""Exact top-k inner product search on a bit-sliced index (Rinfret, O'Neil and O'Neil, 2001).

Vectors are quantised to integers. Each index block stores one bitmap over its rows per component
and bit position. A query's scores are computed by shift-and-add over these bitmaps, using full
adders that process 64 rows per machine word. The top rows are then selected by scanning the sum
from its most significant slice, with ties at the cutoff broken by lowest id.

Index blocks are paired with query blocks in an equi-join, so neither side is broadcast. Each
resulting tile emits at most k rows per query.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from tailrace.llm.arrays import ragged_arange
from tailrace.llm.tasks import Columns, map_groups, map_pieces, get_shuffle_partitions
from tailrace.sources.folders import Folder, new_scratch_folder

# Squared norms below this limit guarantee that every inner product fits in a long.
MAX_SQUARED_NORM = 2.0**62
_WORDS_PER_CHUNK = 1_024


@dataclass(frozen=True)
class BitSlicedIndex:
    """A vector index with one row per block, holding sorted `ids` and their bitmaps in `slices`.

    A component x is stored in `depth` bits as `floor(scale * x)` minus the block's minimum for
    that component.
    """

    blocks: DataFrame
    scale: float

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        scale: float = 256,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        block_rows: int = 8_192,
        folder: Folder | None = None,
    ) -> BitSlicedIndex:
        """Index all valid rows and write the index to `folder` or a new shared scratch folder.

        A row is skipped if its id or vector is null, a component is null or not finite, or the
        quantised norm is large enough that a score could overflow a long. Shorter and empty vectors
        are zero-padded. Rows are deduplicated by id and quantised vector.
        """
        quantised_df = _quantise_vectors(vectors, scale, id_column, vector_column)
        n_blocks = math.ceil(vectors.count() / block_rows)
        schema = "ids array<long>, lowest array<long>, depth int, slices binary"
        blocks = map_groups(
            _dealt(quantised_df, n_blocks).groupBy("block"), _slice_block, schema
        )
        return cls(
            (folder or new_scratch_folder(vectors.sparkSession, "bit-slices")).save(
                blocks
            ),
            scale,
        )

    def top_k(
        self,
        queries: DataFrame,
        k: int,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        skip_own_id: bool = False,
        block_queries: int = 512,
    ) -> DataFrame:
        """Return `query_id`, `rank` (1-based), `vec_id` and `score` for each query's top k rows.

        The score is the inner product of the quantised vectors, with ties broken by lowest id. A
        query returns all rows if there are fewer than k, and none if the index is empty. Queries
        are validated as in `build`; distinct queries that share an id are ranked separately.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        n_query_blocks = math.ceil(queries.count() / block_queries)
        n_buckets = self.blocks.count()
        query_blocks_df = (
            _dealt(
                _quantise_vectors(queries, self.scale, id_column, vector_column),
                n_query_blocks,
            )
            .groupBy("block")
            .agg(collect_list(struct("id", "key", "vector")).alias("queries"))
            .withColumn("lane", explode(sequence(lit(0), lit(max(n_buckets, 1) - 1))))
        )
        index_blocks_df = self.blocks.select(
            "*",
            pmod(xxhash64("ids"), lit(max(n_buckets, 1))).cast("int").alias("lane"),
            explode(sequence(lit(0), lit(max(n_query_blocks, 1) - 1))).alias("block"),
        )
        # Tiles are small but compute-heavy, so Spark must not coalesce these partitions.
        join_keys = ["block", "lane"]
        tiles_df = index_blocks_df.repartition(
            get_shuffle_partitions(queries), *join_keys
        ).join(query_blocks_df.hint("merge"), join_keys)
        candidates_df = map_pieces(
            tiles_df,
            lambda batch: _search_tiles(batch, k, skip_own_id),
            "query_id long, key long, vec_id long, score long",
            bulk="slices",
        )
        rank_window = Window.partitionBy("query_id", "key").orderBy(
            desc("score"), "vec_id"
        )
        ranked_df = candidates_df.withColumn("rank", row_number().over(rank_window))
        return ranked_df.filter(col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )


def weighted_sum(slices: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the weighted sums of `slices` [bit, component, word] as slices [bit, query, word].

    A negative weight multiplies the complement of its component, which adds a constant offset to
    every row's sum. Each set bit of a weight adds one shifted copy of its component's slices.
    """
    depth, n_components, n_words = slices.shape
    operands = np.concatenate(
        [slices, ~slices, np.zeros((depth, 1, n_words), np.uint64)], axis=1
    )
    operand_indices = np.arange(n_components) + n_components * (weights < 0)
    indices_by_bit = []
    for bit in range(int(np.abs(weights).max(initial=0)).bit_length()):
        is_set = np.abs(weights) >> bit & 1
        padded = np.sort(np.where(is_set, operand_indices, 2 * n_components), axis=1)
        indices_by_bit.append(padded[:, : is_set.sum(axis=1).max()].T)

    sum_slices: list[np.ndarray] = []
    carries = [np.zeros((0, len(weights), n_words), np.uint64)]
    while (bit_pos := len(sum_slices)) < depth + len(indices_by_bit) or len(
        carries
    ) > 1:
        shifted = (
            operands[bit_pos - shift][indices]
            for shift, indices in enumerate(indices_by_bit)
            if 0 <= bit_pos - shift < depth
        )
        bit_slice, carries = _carry_save_add(np.concatenate([*carries, *shifted]))
        sum_slices.append(bit_slice)
    return np.array(sum_slices)


def select_top_k(
    slices: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, row) indices of the top k `eligible` rows, breaking ties by row order."""
    above, tied = np.zeros_like(eligible), eligible
    for bit_slice in slices[::-1]:
        candidates = above | (tied & bit_slice)
        exceeds_k = _popcount(candidates) > k
        above = np.where(exceeds_k, above, candidates)
        tied = tied & np.where(exceeds_k, bit_slice, ~bit_slice)
    boundary = _unpack_bits(tied)
    boundary &= np.cumsum(boundary, axis=1, dtype=np.int32) <= k - _popcount(above)
    return np.nonzero(_unpack_bits(above) | boundary)


def _carry_save_add(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add equal-weight bitmaps in place, returning their parity and the next bit's carries."""
    carries = [bitmaps[:0]]
    while n_triples := len(bitmaps) // 3:
        a, b, c = bitmaps[-3 * n_triples :].reshape(3, n_triples, *bitmaps.shape[1:])
        carry = a & b
        b ^= a
        np.bitwise_xor(b, c, out=a)
        b &= c
        carry |= b
        carries.append(carry)
        bitmaps = bitmaps[: -2 * n_triples]
    if len(bitmaps) == 2:
        carries.append(bitmaps[:1] & bitmaps[1:])
    return np.bitwise_xor.reduce(bitmaps), carries


def _quantise_vectors(
    vectors: DataFrame, scale: float, id_column: str, vector_column: str
) -> DataFrame:
    """Return the valid rows as `id`, the quantised `vector` and `key`, a hash of both."""
    df = vectors.select(
        col(id_column).cast("long").alias("id"),
        col(vector_column).cast("array<double>").alias("vector"),
    )
    # A null, NaN or infinite component propagates to the sum, which then fails the comparison.
    squared_norm = (
        aggregate("vector", lit(0.0), lambda acc, x: acc + x * x) * float(scale) ** 2
    )
    valid_df = df.filter(col("id").isNotNull() & (squared_norm < MAX_SQUARED_NORM))
    quantised_df = valid_df.withColumn(
        "vector", transform("vector", lambda x: floor(x * float(scale)))
    )
    return quantised_df.withColumn("key", xxhash64("id", "vector"))


def _dealt(df: DataFrame, n_blocks: int) -> DataFrame:
    return df.distinct().withColumn(
        "block", pmod("key", lit(max(n_blocks, 1))).cast("int")
    )


def _slice_block(block: pa.Table) -> Columns:
    block = block.sort_by("id")
    values = _to_padded_matrix(block["vector"].combine_chunks())
    min_values = values.min(axis=0)
    deltas = np.ascontiguousarray((values - min_values).T)
    depth = max(int(deltas.max(initial=0)).bit_length(), 1)
    slices = np.array([_pack_bits(deltas >> bit & 1 > 0) for bit in range(depth)])
    return {
        "ids": [block["id"].to_numpy()],
        "lowest": [min_values],
        "depth": [depth],
        "slices": [slices.tobytes()],
    }


def _search_tiles(tiles: pa.RecordBatch, k: int, skip_own_id: bool) -> Columns:
    results = []
    for i in range(len(tiles)):
        ids, min_values = (
            tiles[name][i].values.to_numpy() for name in ("ids", "lowest")
        )
        depth = tiles["depth"][i].as_py()
        n_words = -(-len(ids) // 64)
        slices = np.frombuffer(tiles["slices"][i].as_py(), np.uint64)
        slices = slices.reshape(depth, len(min_values), n_words)
        queries, chunk_size = tiles["queries"][i].values, max(
            _WORDS_PER_CHUNK // n_words, 1
        )
        for chunk in (
            queries[start : start + chunk_size]
            for start in range(0, len(queries), chunk_size)
        ):
            query_ids = chunk.field("id").to_numpy()
            keys = chunk.field("key").to_numpy()
            weights = _to_padded_matrix(chunk.field("vector"), len(min_values))[
                :, : len(min_values)
            ]
            sums = weighted_sum(slices, weights)
            query, row = select_top_k(
                sums, _pack_bits((ids != query_ids[:, None]) | (not skip_own_id)), k
            )
            bits = sums[:64, query, row // 64] >> (row % 64).astype(
                np.uint64
            ) & np.uint64(1)
            # The sum and offset may each overflow, but their total is the score, which fits int64.
            values = (bits.view(np.int64) << np.arange(len(bits))[:, None]).sum(axis=0)
            offsets = weights @ min_values + weights.clip(max=0).sum(axis=1) * (
                2**depth - 1
            )
            results.append(
                [query_ids[query], keys[query], ids[row], values + offsets[query]]
            )
    return dict(
        zip(("query_id", "key", "vec_id", "score"), np.hstack(results), strict=True)
    )


def _to_padded_matrix(vectors: pa.ListArray, min_width: int = 0) -> np.ndarray:
    """Stack the vectors as rows of a zero-padded matrix with at least `min_width` columns."""
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=min_width)), np.int64)
    flat_indices = ragged_arange(np.arange(len(sizes)) * matrix.shape[1], sizes)
    matrix.ravel()[flat_indices.values] = vectors.flatten().to_numpy()
    return matrix


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    padded = np.pad(flags, [(0, 0), (0, -flags.shape[1] % 64)])
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


def _unpack_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=1, bitorder="little").view(bool)


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, keepdims=True, dtype=np.int64)
