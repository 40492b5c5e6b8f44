"""Hot key detection and skew-resistant joins."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    expr,
    from_json,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
)

from tailrace.session import get_max_broadcast_rows, get_hot_group_threshold

MAX_HOT_GROUPS = 10_000
MAX_SALTS = 4_096
MAX_LOOKUP_ROWS = 100_000
BITMAP_WORDS = 32_768


@dataclass(frozen=True)
class GroupProfile:
    """A DataFrame's grouping columns and its hot groups, which are too large for a single task.

    Attributes:
        columns: The grouping columns.
        hot_sizes: Row counts of the hot groups, limited to the `MAX_HOT_GROUPS` largest.
        is_hot: Predicate matching the rows of those groups. False positives are possible;
            they add a little overhead but never affect results.
        is_unlisted: The equivalent predicate for the remaining hot groups, mutually exclusive
            with `is_hot`. None if all hot groups are listed.
    """

    columns: list[str]
    hot_sizes: list[int]
    is_hot: Column
    is_unlisted: Column | None = None

    @property
    def may_be_hot(self) -> Column:
        """Predicate matching the rows of all hot groups, listed or unlisted."""
        return (
            self.is_hot if self.is_unlisted is None else self.is_hot | self.is_unlisted
        )

    def refined(self, df: DataFrame, *columns: str) -> GroupProfile:
        """Subdivide the groups by `columns`. Only hot groups need to be recounted."""
        if not self.hot_sizes:
            return GroupProfile([*self.columns, *columns], [], self.is_hot)
        return find_groups(df.filter(self.may_be_hot), [*self.columns, *columns])


def find_groups(
    df: DataFrame, columns: Sequence[str], weight: Column | int = 1
) -> GroupProfile:
    """Profile group sizes in a pass that reads only `columns` and pre-aggregates their hashes.

    Each row contributes `weight` to its group's size.
    """
    key_hash = expr(_hash_sql(columns))
    sizes = df.groupBy(key_hash.alias("hash")).agg(F.sum(lit(weight)).alias("count"))
    hot_groups = sizes.filter(col("count") > get_hot_group_threshold(df.sparkSession))
    largest = hot_groups.orderBy(desc("count")).take(MAX_HOT_GROUPS + 1)
    listed_sizes = dict(largest[:MAX_HOT_GROUPS])
    hash_literals = ", ".join(f"{value}L" for value in listed_sizes)
    is_hot = expr(
        f"{_hash_sql(columns)} IN ({hash_literals})" if listed_sizes else "false"
    )
    is_unlisted = (
        ~is_hot & _bitmap_might_contain(key_hash, hot_groups)
        if len(largest) > len(listed_sizes)
        else None
    )
    return GroupProfile(list(columns), list(listed_sizes.values()), is_hot, is_unlisted)


def salted_join(df: DataFrame, lookup: DataFrame, groups: GroupProfile) -> DataFrame:
    """Left-join `df` to a `lookup` with unique join keys of matching types.

    Rows with a hot key are salted by their Spark partition ID, and only the lookup rows for
    hot keys are replicated. The salt does not depend on row order, so a task retried after
    executor loss assigns the same salts.
    """
    if not groups.hot_sizes:
        return df.join(lookup, groups.columns, "left")

    def get_salt_count(group_size: int) -> int:
        return min(
            8 * math.ceil(group_size / get_hot_group_threshold(df.sparkSession)),
            MAX_SALTS,
        )

    num_salts = when(groups.is_hot, get_salt_count(max(groups.hot_sizes)))
    if groups.is_unlisted is not None:
        num_salts = num_salts.when(
            groups.is_unlisted, get_salt_count(min(groups.hot_sizes))
        )
    num_salts = num_salts.otherwise(1)
    salted_df = df.withColumn("_salt", spark_partition_id() % num_salts)
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup, [*groups.columns, "_salt"], "left").drop(
        "_salt"
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow `lookup` if it has at most `MAX_LOOKUP_ROWS` rows.

    A join on low-cardinality keys, such as table names, cannot be shuffled evenly.
    """
    spark = lookup.sparkSession
    arrow_table = lookup.limit(MAX_LOOKUP_ROWS + 1).toArrow()
    if len(arrow_table) > MAX_LOOKUP_ROWS:
        return lookup
    return broadcast(spark.createDataFrame(arrow_table, lookup.schema))


def bloom_prefilter(
    history: DataFrame, batch: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Filter out most `history` rows that cannot match `batch` before they are shuffled.

    The batch is broadcast as a Bloom filter with a fixed number of 64-bit words. Larger
    batches produce more false positives, but there are never false negatives. The
    `join_keys` must have the same types on both sides.
    """
    return history.join(*_build_bloom_filter(batch, join_keys), "left_semi")


def split_match_candidates(
    df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into possible matches for `keys_df` and non-matches.

    Rows with a null join key never match, so all of them are returned as non-matches.
    As in `bloom_prefilter`, the `join_keys` must have the same types on both sides.
    """
    bloom_filter, may_match = _build_bloom_filter(keys_df, join_keys)
    for name in join_keys:
        may_match &= col(name).isNotNull()
    return df.join(bloom_filter, may_match, "left_semi"), df.join(
        bloom_filter, may_match, "left_anti"
    )


def sparse_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join `df` to a `lookup` that few rows match, shuffling only the candidate matches.

    Both inputs are read twice. As in `bloom_prefilter`, the `join_keys` must have the same types
    on both sides, and a larger lookup only increases the number of shuffled rows.
    """
    candidates_df, unmatched_df = split_match_candidates(df, lookup, join_keys)
    return unmatched_df.unionByName(
        candidates_df.join(lookup, list(join_keys), "left"), allowMissingColumns=True
    )


def _bitmap_might_contain(key_hash: Column, hashes_df: DataFrame) -> Column:
    """Test whether `key_hash` may be in `hashes_df`, using a literal bitmap of `BITMAP_WORDS` words."""

    def locate_bit(hash_value: Column) -> tuple[Column, Column]:
        word_index = pmod(shiftright(hash_value, 6), lit(BITMAP_WORDS))
        return word_index.cast("int"), hash_value.bitwiseAND(63).cast("int")

    word_index, bit_index = locate_bit(col("hash"))
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    words_by_index = dict(hashes_df.groupBy(word_index).agg(bit_or(bit_mask)).collect())
    bitmap = json.dumps([words_by_index.get(index, 0) for index in range(BITMAP_WORDS)])
    word_index, bit_index = locate_bit(key_hash)
    return getbit(from_json(lit(bitmap), "array<bigint>")[word_index], bit_index) == 1


def _build_bloom_filter(
    df: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return the Bloom filter's words with a broadcast hint, and the join condition to probe them."""
    hash_expr = _hash_sql(join_keys)
    word_index = expr(
        f"pmod({hash_expr}, {max(1, get_max_broadcast_rows(df.sparkSession))})"
    )
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
            for shift in (52, 58)
        )
    )
    words = df.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    may_match = (word_index == words["_word"]) & (
        words["_bits"].bitwiseAND(bit_mask) == bit_mask
    )
    return broadcast(words), may_match


def _hash_sql(columns: Sequence[str]) -> str:
    quoted_cols = ", ".join(f"`{name}`" for name in columns)
    return f"xxhash64({quoted_cols})"
