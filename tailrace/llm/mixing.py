"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

If a source's target is `rate` times its size, each of its documents first gets `floor(rate)` base
copies. The remainder of the target is sampled, with each document's inclusion probability p
proportional to its importance. Documents whose p reaches 1 always get an extra copy. The rest are
ranked by `odds(u) / odds(p)`, with u uniform, and selected in ascending order until the sample
reaches its fixed size. That size uses the same unit as the targets, such as words, so the mix meets
its targets even when document lengths vary widely.

To avoid sorting an entire source, a histogram of the ranks locates the bin containing the cutoff,
and only that bin is sorted. Each document is then compared with the cutoff rank locally.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    row_number,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tailrace.llm.frames import get_unused_column_name, with_struct_fields
from tailrace.plans.skew import broadcast_if_small
from tailrace.sources.folders import Folder, new_scratch_folder

RANK_BINS = 4_096

WeightFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for the size of a mix and its allocation across sources.

    Attributes:
        weigh: Adds a `weight` column to a DataFrame of `source` and `source_size`. Sources with a
            null, zero or negative weight are excluded from the mix.
        total_share: The size of the mix, as a multiple of the corpus size.
        max_copies: The maximum number of copies per document. Any allocation that exceeds a
            source's capacity is redistributed to the other sources by weight.
        seed: The random seed for sampling.
    """

    weigh: WeightFunction
    total_share: float = 1.0
    max_copies: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if self.total_share < 0 or self.max_copies < 1:
            raise ValueError(f"invalid settings: {self}")


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
        weight_array = array(*(lit(float(weight)) for weight in weights))
        return sources.withColumn("weight", weight_array[source_index % len(weights)])

    return assign_weights


def weights_from_table(table: DataFrame) -> WeightFunction:
    """Look up weights in a table of `source` and `weight`, summing over duplicate sources."""
    weights = table.groupBy(col("source").alias("named")).agg(
        F.sum("weight").alias("weight")
    )
    return lambda sources: sources.join(weights, expr("source <=> named"), "left").drop(
        "named"
    )


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    size: Column,
    importance: Callable[[Column], Column] = sqrt,
    source_column: str = "source",
    id_column: str = "doc_id",
) -> DataFrame:
    """Add `size`, `source_size`, `target` and `copies` columns, replacing any with the same name.

    The total size of a source's copies differs from its target by at most half the size of the
    document at the cutoff. The random draw depends only on the seed and the row's ID and size, so
    reruns are deterministic.

    Args:
        size: Each document's size. Null or negative sizes count as 0, and those rows get no copies.
        importance: Maps the size to the row's relative probability of an extra copy beyond the base
            copies. May reference other columns. Rows with null or 0 importance are ranked last.

    Null sources and IDs are treated as ordinary values. Rows with the same ID, size and importance
    are selected or skipped together. Empty input gives empty output. The documents are not shuffled
    unless there are too many sources to broadcast.
    """
    doc_column = get_unused_column_name(docs, "own")
    quota_column = get_unused_column_name(docs, "quota")
    df = docs.withColumn(doc_column, greatest(size.cast("long"), lit(0)))
    doc_struct = struct(
        col(source_column).alias("source"),
        col(doc_column).alias("size"),
        greatest(nanvl(importance(col(doc_column)), lit(0.0)), lit(1e-12)).alias(
            "importance"
        ),
        _hash_to_uniform(xxhash64(lit(config.seed), id_column, doc_column)).alias(
            "draw"
        ),
    )
    df = df.withColumn(doc_column, doc_struct)
    folder = new_scratch_folder(docs.sparkSession, "mix")
    with folder.draft() as scratch:
        doc_stats = (scratch / "sized").save(df.select(col(doc_column).alias("own")))
        quotas = (scratch / "quotas").save(_compute_quotas(doc_stats, config, scratch))
        quotas = (folder / "quotas").save(_with_cutoff_rank(doc_stats, quotas, scratch))
    joined = _with_quota(df, doc_column, quotas, quota_column)
    doc = col(doc_column)
    quota = col(quota_column)
    has_extra_copy = coalesce(_rank(doc, quota) <= quota["last_rank"], lit(False))
    copies = when(
        doc["size"] > 0, quota["whole"] + has_extra_copy.cast("int")
    ).otherwise(0)
    result = struct(
        doc["size"].alias("size"),
        quota["source_size"].alias("source_size"),
        quota["target"].alias("target"),
        copies.alias("copies"),
    )
    return with_struct_fields(joined, result).drop(doc_column, quota_column)


def expand_copies(mix_plan: DataFrame) -> DataFrame:
    """Repeat each row of a mix plan `copies` times, numbered from 1 in the `copy` column."""
    selected = mix_plan.filter(col("copies") > 0)
    return selected.withColumn("copy", explode(sequence(lit(1), "copies")))


def _compute_quotas(
    doc_stats: DataFrame, config: MixConfig, scratch: Folder
) -> DataFrame:
    """Compute each source's `target`, base copy count (`whole`) and `remainder` to sample."""
    sources = doc_stats.groupBy("own.source").agg(
        F.sum("own.size").alias("source_size"),
        F.sum(col("own.size") * col("own.importance")).alias("mass"),
    )
    weight = greatest(col("weight").cast("double"), lit(0))
    sources = (scratch / "sources").save(
        config.weigh(sources).withColumn("weight", weight)
    )
    weight = col("weight")
    capacity = col("source_size") * config.max_copies
    total_target = config.total_share * (
        sources.agg(F.sum("source_size")).first()[0] or 0
    )
    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = capacity <= weight * scale
        capped_size, uncapped_weight, n_capped = sources.agg(
            F.sum(when(is_capped, capacity)),
            F.sum(when(~is_capped, weight)),
            count_if(is_capped),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        scale = max(scale, (total_target - (capped_size or 0)) / uncapped_weight)
        prev_n_capped = n_capped
    base_copies = coalesce(floor(try_divide("target", "source_size")), lit(0))
    return (
        sources.withColumn("target", least(capacity.cast("double"), weight * scale))
        .withColumn("whole", base_copies.cast("int"))
        .withColumn("remainder", col("target") - col("whole") * col("source_size"))
    )


def _with_cutoff_rank(
    doc_stats: DataFrame, quotas: DataFrame, scratch: Folder
) -> DataFrame:
    """Add `last_rank`, the cutoff at which a source's sample size is closest to its remainder."""
    ranked = (
        _with_quota(doc_stats, "own", quotas, "quota")
        .filter("own.size > 0 AND quota.remainder > 0")
        .select("own", "quota.remainder", _rank(col("own"), col("quota")).alias("rank"))
        .withColumn("bin", floor(RANK_BINS * col("rank") / (1 + col("rank"))))
    )
    bins = ranked.groupBy("own.source", "remainder", "bin").agg(
        F.sum("own.size").alias("size"), F.max("rank").alias("rank")
    )
    bins = (scratch / "bins").save(
        _with_remaining_quota(bins, col("remainder"), "bin").filter("room > 0")
    )
    cutoff_bins = bins.filter("room < size").select("source", "bin", "room")
    cutoff_bin_ranks = (
        _with_quota(ranked, "own", cutoff_bins, "last")
        .filter("bin = last.bin")
        .groupBy("own.source", col("last.room").alias("bin_room"), "rank")
        .agg(F.sum("own.size").alias("size"))
    )
    within_quota = _with_remaining_quota(
        cutoff_bin_ranks, col("bin_room"), "rank"
    ).filter("room >= size / 2")
    included_bins = bins.filter("room >= size")
    selected = included_bins.select("source", "rank").union(
        within_quota.select("source", "rank")
    )
    cutoffs = selected.groupBy(col("source").alias("taken_from")).agg(
        F.max("rank").alias("last_rank")
    )
    return quotas.join(cutoffs, expr("source <=> taken_from"), "left").drop(
        "taken_from"
    )


def _with_remaining_quota(df: DataFrame, quota: Column, order_column: str) -> DataFrame:
    """Add `room`: the source's `quota` minus the cumulative size of its preceding rows."""
    cumulative_size = F.sum("size").over(
        Window.partitionBy("source").orderBy(order_column)
    )
    return df.withColumn("room", quota - cumulative_size + col("size"))


def _with_quota(df: DataFrame, own: str, quotas: DataFrame, name: str) -> DataFrame:
    quota_structs = broadcast_if_small(quotas.select(struct("*").alias(name)))
    return df.join(quota_structs, col(own)["source"].eqNullSafe(col(name)["source"]))


def _rank(doc: Column, quota: Column) -> Column:
    """Return the Pareto rank: random odds over inclusion odds, or 0 if inclusion is certain."""
    prob_per_importance = try_divide(quota["remainder"], quota["mass"])
    inclusion_prob = least(doc["importance"] * prob_per_importance, lit(1))
    return try_divide(
        doc["draw"] * (1 - inclusion_prob), (1 - doc["draw"]) * inclusion_prob
    )


def _hash_to_uniform(hash_value: Column) -> Column:
    """Map a 64-bit hash to a uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(hash_value, 12) + 0.5) / 2.0**52
