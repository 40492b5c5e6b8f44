"""An exact similarity self-join on shingle sets under Jaccard distance.

Two documents match if their distance is at most `max_distance = 1 - threshold`. As in Quickjoin
(Jacox and Samet, 2008), pivots partition a region into Voronoi cells. A document's home cell is
that of its nearest pivot, and it is replicated to the window of every other cell where the triangle
inequality allows a match. A document's home region therefore contains all of its matches.

Using documents as pivots would not partition the data, since almost all texts are at distance 1
from any given one. Instead, each document defines a pivot: the set of shingles that occur first in
that document within its region. These sets are disjoint, so one shuffle of the shingles yields
every exact document-to-pivot distance. Documents far from all pivots form an outer cell.

A region too large for one task is partitioned recursively with new pivots. A region that does not
shrink is a dense cluster of near-duplicates. Its core (members within `max_distance / 2` of the
pivot) is linked without comparison, and its rim (all other members) is compared in tiles. Tiles
return match counts and a spanning forest, never the full list of pairs.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    expr,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tailrace.llm.arrays import RaggedArray, changes, find_runs
from tailrace.llm.components import find_component_roots
from tailrace.llm.frames import (
    select_texts_by_id,
    deduplicate_by_id,
    get_unused_column_name,
)
from tailrace.llm.postings import Postings, SharedPostings, summarise_shared
from tailrace.llm.tasks import (
    Columns,
    as_bytes,
    map_groups,
    map_pieces,
    get_shuffle_partitions,
)
from tailrace.llm.words import Words, distinct, hash_shingles
from tailrace.plans.skew import find_groups, bloom_prefilter, sparse_join, salted_join
from tailrace.sources.folders import Folder, new_scratch_folder

# Load each member adds to a region on top of its shingle count, since it widens the pair matrix.
MEMBER_OVERHEAD = 1_000
# To keep all tasks busy, a tile side can shrink down to this fraction of the task load.
MIN_TILE_FRACTION = 1 / 8

_EPSILON = 1e-9
_COLUMNS_PER_CHUNK = 4_096


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and task sizing for the similarity join.

    Attributes:
        shingle_words: Words per shingle. Text is split on ASCII whitespace and A-Z is lowercased.
            A shorter text is a single shingle. Shingles are compared by their 64-bit hashes.
        threshold: Minimum Jaccard similarity for a match, evaluated with integer arithmetic.
        task_load: Approximate maximum number of shingles in a region joined by a single task, or
            in one side of a tile. Does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    task_load: int = 500_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1 or self.task_load < 1:
            raise ValueError(f"invalid settings: {self}")

    def sets(self, texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Return the sorted set of shingle hashes for each text."""
        return distinct(
            hash_shingles(Words.split(as_bytes(texts)).hashes(), self.shingle_words)
        )

    def links[T: (Column, np.ndarray)](self, intersection: T, union: T) -> T:
        """Return whether the given intersection and union sizes meet the threshold."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return intersection * ratio.denominator >= union * ratio.numerator


def find_jaccard_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles`, `component_id` and `n_links`.

    `component_id` is the smallest ID in the document's connected component. `n_links` is the
    number of other documents it matches directly, including exact duplicates.

    IDs must be integers. Rows with a null ID are dropped, and rows sharing an ID are deduplicated
    to the text that sorts last. A null or wordless text has no shingles and matches nothing.
    Texts are never truncated, other columns are ignored, and empty input yields empty output.
    """
    texts = select_texts_by_id(docs, id_column, text_column)
    folder = new_scratch_folder(docs.sparkSession, "jaccard")
    with folder.draft() as scratch:
        digests = (scratch / "digests").save(_compute_set_digests(texts, similarity))
        points = (scratch / "points").save(
            digests.filter("size > 0")
            .groupBy("digest", "size")
            .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        )
        matches = (scratch / "found").save(
            _similarity_join(texts, points.drop("digest"), similarity, scratch)
        )
        roots = find_component_roots(
            matches.select("id", "peer"), scratch / "components"
        )
        digest_components = (
            points.join(
                matches.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
            )
            .join(roots.withColumnRenamed("node", "id"), "id", "left")
            .selectExpr(
                "digest",
                "coalesce(root, id) AS root",
                "copies - 1 + coalesce(links, 0) AS links",
            )
        )
        result = salted_join(
            digests, digest_components, find_groups(digests, ["digest"])
        ).selectExpr(
            "id AS doc_id",
            "size AS n_shingles",
            "coalesce(root, id) AS component_id",
            "coalesce(links, 0) AS n_links",
        )
        return (folder / "components").save(result)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest ID per component, unchanged. Rows with a null ID are kept."""
    docs = deduplicate_by_id(docs, id_column, text_column)
    join_key = get_unused_column_name(docs, "key")
    duplicate_flag = get_unused_column_name(docs, "copy")
    duplicates = (
        find_jaccard_components(docs, similarity, id_column, text_column)
        .filter("doc_id != component_id")
        .select(col("doc_id").alias(join_key), lit(True).alias(duplicate_flag))
    )
    flagged_docs = sparse_join(
        docs.withColumn(join_key, col(id_column).cast("long")), duplicates, [join_key]
    )
    return flagged_docs.filter(col(duplicate_flag).isNull()).drop(
        join_key, duplicate_flag
    )


def _compute_set_digests(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each shingle set's size and digest, so identical sets deduplicate to one point."""

    def digest_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = similarity.sets(batch["text"])
        digests = [hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets]
        return {"id": batch["id"], "size": shingle_sets.sizes, "digest": digests}

    return map_pieces(texts, digest_batch, "id long, size long, digest binary")


def _similarity_join(
    texts: DataFrame, points: DataFrame, similarity: SimilarityConfig, scratch: Folder
) -> DataFrame:
    """Self-join the distinct shingle sets (`points`), returning rows of `id`, `links` and `peer`.

    `links` is a partial count of matching documents from other points, and `peer` is a point in
    the same connected component.
    """
    totals = points.agg(F.sum(col("size") * col("copies")), F.sum("copies"))
    n_shingles, n_documents = totals.fillna(0).first()
    region = lit(0).cast("long")
    load = lit(n_shingles + MEMBER_OVERHEAD * n_documents)
    members = points.withColumns({"region": region, "home": lit(True), "load": load})
    region_texts = texts.withColumn("region", region)
    leaf_cells = []
    for depth in count():
        level_folder = scratch / f"depth-{depth}"
        distances = _compute_pivot_distances(
            members, region_texts, n_shingles, similarity, level_folder
        )
        cells = _cells(distances, similarity, level_folder)
        if not depth:
            candidate_texts = bloom_prefilter(texts, cells, ["id"]).join(
                cells, "id", "left_semi"
            )
            texts = (scratch / "texts").save(candidate_texts)
        leaf_cells.append(cells.filter("NOT divisible"))
        members = cells.filter("divisible")
        n_shingles = members.agg(F.sum("size")).first()[0]
        if not n_shingles:
            break
        region_texts = (level_folder / "holders").save(
            bloom_prefilter(texts, members, ["id"]).join(members, "id")
        )
    return _join_regions(
        reduce(DataFrame.unionByName, leaf_cells), texts, similarity, scratch
    )


def _compute_pivot_distances(
    members: DataFrame,
    region_texts: DataFrame,
    n_shingles: int,
    similarity: SimilarityConfig,
    folder: Folder,
) -> DataFrame:
    """Return a row per member and `pivot` with `distance` below 1, including the `nearest` pivot.

    `region_texts` holds the texts that define the pivots. A member with too many shingles unique
    to it within its region cannot meet the threshold and is dropped.
    """

    def build_postings(batch: pa.RecordBatch) -> Postings:
        shingle_sets = similarity.sets(batch["text"])
        region = batch["region"].to_numpy()
        keys = shingle_sets.values.view(np.int64) ^ shingle_sets.spread(region)
        return Postings(
            keys,
            shingle_sets.spread(batch["id"].to_numpy() ^ region),
            np.zeros_like(keys),
        )

    overlaps = summarise_shared(
        region_texts.select("region", "id", "text"),
        build_postings,
        _count_overlaps,
        "holder long, shared long, borrowed long, pivots array<long>, overlaps array<long>",
        n_shingles,
    )
    member_columns = ["region", "id", "size", "copies", "home", "load"]
    profiles = (folder / "profiles").save(
        members.select(*member_columns, expr("id ^ region AS holder")).join(
            overlaps, "holder"
        )
    )
    pivot_overlaps = profiles.filter(
        similarity.links(col("shared"), col("size"))
    ).selectExpr(
        *member_columns,
        """inline(arrays_zip(array_append(pivots, holder), array_append(overlaps, size - borrowed)))
           AS (pivot, overlap)""",
    )
    pivot_overlaps = pivot_overlaps.filter("overlap > 0")
    pivots = profiles.selectExpr("holder AS pivot", "size - borrowed AS pivot_size")
    distances = salted_join(
        pivot_overlaps, pivots, find_groups(pivot_overlaps, ["pivot"])
    ).selectExpr(
        *member_columns,
        "pivot",
        "1 - overlap / (size + pivot_size - overlap) AS distance",
    )
    nearest = F.min(struct("distance", "pivot")).over(
        Window.partitionBy("region", "id")
    )
    return (folder / "distances").save(distances.withColumn("nearest", nearest))


def _count_overlaps(shared: SharedPostings) -> Columns:
    """Count each document's shared shingles and its overlap with other documents' pivots."""
    order = np.lexsort((shared.first_holder, shared.holder))
    doc_keys = shared.holder[order]
    pivot_keys = shared.first_holder[order]
    first, last = find_runs(changes(doc_keys, pivot_keys))
    doc_keys = doc_keys[first]
    pivot_keys = pivot_keys[first]
    doc_starts, _ = find_runs(changes(doc_keys))
    overlaps = RaggedArray(last - first + 1, np.append(doc_starts, len(doc_keys)))
    other_overlaps = overlaps.keep(pivot_keys != doc_keys)
    return {
        "holder": doc_keys[doc_starts],
        "shared": overlaps.reduce(),
        "borrowed": other_overlaps.reduce(),
        "pivots": pa.ListArray.from_arrays(
            other_overlaps.bounds, pivot_keys[pivot_keys != doc_keys]
        ),
        "overlaps": pa.ListArray.from_arrays(
            other_overlaps.bounds, other_overlaps.values
        ),
    }


def _cells(
    distances: DataFrame, similarity: SimilarityConfig, folder: Folder
) -> DataFrame:
    """Build new regions from the Voronoi cells and their windows, dropping single-member regions.

    If x's home pivot is p and y is within `max_distance` of x, the triangle inequality gives
    d(y, p) <= d(y, y's nearest pivot) + 2 * max_distance and d(y, p) <= cell radius + max_distance.
    The radius stays below 1 - max_distance, so y is never among the omitted members at distance 1
    from p. Members at least that far from all pivots have the outer cell as their home, and their
    matches are at most `max_distance` closer to a pivot.
    """
    max_distance = 1 - similarity.threshold + _EPSILON
    distance = col("distance")
    nearest_distance = col("nearest.distance")
    is_near_pivot = nearest_distance < 1 - max_distance
    inner_cells = distances.filter(
        distance <= nearest_distance + 2 * max_distance
    ).withColumns(
        {
            "home": col("home")
            & is_near_pivot
            & (col("pivot") == col("nearest.pivot")),
            "region": xxhash64("region", "pivot"),
        }
    )
    outer_cells = distances.filter(
        (col("pivot") == col("nearest.pivot"))
        & (nearest_distance >= 1 - 2 * max_distance)
    )
    outer_cells = outer_cells.withColumns(
        {
            "home": col("home") & ~is_near_pivot,
            "region": xxhash64("region"),
            "distance": lit(1.0),
        }
    )
    cells = inner_cells.unionByName(outer_cells).withColumnRenamed(
        "load", "parent_load"
    )
    region_groups = find_groups(cells, ["region"])
    radii = cells.filter("home").groupBy("region").agg(F.max(distance).alias("radius"))
    cells = (folder / "windows").save(
        salted_join(cells, radii, region_groups).filter(
            distance <= col("radius") + max_distance
        )
    )
    loads = cells.groupBy("region").agg(
        F.sum(col("size") + MEMBER_OVERHEAD).alias("load"),
        F.count("*").alias("n_members"),
    )
    is_oversized = col("load") > similarity.task_load
    cells_with_load = salted_join(cells, loads, region_groups).filter("n_members > 1")
    return (folder / "cells").save(
        cells_with_load.select(
            *("region", "id", "size", "copies", "home", "load"),
            (is_oversized & (2 * col("load") <= col("parent_load"))).alias("divisible"),
            (
                is_oversized & (2 * distance <= 1 - similarity.threshold - _EPSILON)
            ).alias("core"),
        )
    )


def _join_regions(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, scratch: Folder
) -> DataFrame:
    """Link each region's core members without comparison, and compare all other pairs in tiles.

    Rim (non-core) blocks are numbered before core blocks. A tile pairs a rim block with itself or
    with a later block. A small region has no core and one block, so it has a single tile. Tiles of
    larger regions are assigned to tasks round-robin.
    """
    is_core = col("core")
    n_tasks = get_shuffle_partitions(members)
    block_load = _compute_block_load(members, similarity, n_tasks)

    def count_blocks(condition: Column) -> Column:
        return least(ceil(_sum_load(condition) / block_load), count_if(condition))

    layouts = members.groupBy("region").agg(
        count_blocks(~is_core).alias("rim_blocks"),
        count_blocks(is_core).alias("core_blocks"),
        F.sum(when(is_core, col("copies"))).alias("core_copies"),
        F.min(when(is_core, col("id"))).alias("core_id"),
    )
    members_with_layout = salted_join(
        members, layouts, find_groups(members, ["region"])
    )
    members_with_layout = (scratch / "placed").save(members_with_layout)
    core_matches = members_with_layout.filter(is_core).selectExpr(
        "id", "IF(home, core_copies - copies, 0) AS links", "core_id AS peer"
    )
    block_expr = "IF(core, rim_blocks + pmod(xxhash64(id), core_blocks), pmod(xxhash64(id), rim_blocks))"
    other_blocks_expr = "sequence(0, rim_blocks + IF(core, 0, core_blocks) - 1)"
    low = "least(block, other)"
    high = "greatest(block, other)"
    tile_expr = (
        f"{low} * (rim_blocks + core_blocks) - {low} * ({low} + 1) div 2 + {high}"
    )
    tiled = (
        members_with_layout.filter("rim_blocks > 0")
        .join(texts, "id")
        .withColumns(
            {"block": expr(block_expr), "other": explode(expr(other_blocks_expr))}
        )
        .selectExpr(
            "region",
            "id",
            "copies",
            "home",
            "text",
            "block",
            "other",
            f"{tile_expr} AS tile",
        )
        .withColumn("task", expr(f"int((pmod(region, {n_tasks}) + tile) % {n_tasks})"))
    )
    tile_matches = map_groups(
        tiled.repartitionById(n_tasks, "task").groupBy("task", "region", "tile"),
        lambda tile: _compare_tile(tile, similarity),
        "id long, links long, peer long",
    )
    return tile_matches.unionByName(core_matches)


def _compute_block_load(
    members: DataFrame, similarity: SimilarityConfig, tasks: int
) -> float:
    """Return the side of a square tile covering one task's share of pairs, capped at `task_load`.

    Square tiles balance the load with minimal replication (Okcan and Riedewald, 2011).
    """
    rim_load = _sum_load(~col("core"))
    core_load = _sum_load(col("core"))
    areas = members.groupBy("region").agg(
        (rim_load * (rim_load / 2 + core_load)).alias("area")
    )
    tile_side = math.sqrt((areas.agg(F.sum("area")).first()[0] or 0) / tasks)
    return min(
        max(tile_side, MIN_TILE_FRACTION * similarity.task_load), similarity.task_load
    )


def _sum_load(condition: Column) -> Column:
    return F.sum(when(condition, col("size") + MEMBER_OVERHEAD).otherwise(0))


def _compare_tile(tile: pa.Table, similarity: SimilarityConfig) -> Columns:
    """Find all matches in a tile, counting them only for members in their home region."""
    tile = tile.sort_by("id")
    ids = tile["id"].to_numpy()
    block = tile["block"].to_numpy()
    shingle_sets = similarity.sets(tile["text"])
    intersections = _compute_intersection_sizes(shingle_sets)
    adjacency = similarity.links(
        intersections, shingle_sets.sizes[:, None] + shingle_sets.sizes - intersections
    )
    adjacency &= tile["other"].to_numpy()[:, None] == block
    np.fill_diagonal(adjacency, False)
    has_match = adjacency.any(axis=1)
    match_counts = (adjacency @ tile["copies"].to_numpy()) * tile["home"].to_numpy()
    return {
        "id": ids[has_match],
        "links": match_counts[has_match],
        "peer": ids[_find_local_roots(adjacency)][has_match],
    }


def _compute_intersection_sizes(shingle_sets: RaggedArray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying binary matrices of shared shingles."""
    n_sets = len(shingle_sets.sizes)
    order = np.argsort(shingle_sets.values)
    is_run_start = changes(shingle_sets.values[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    row = shingle_sets.spread(np.arange(n_sets))[order][is_shared]
    column = np.cumsum(is_run_start[is_shared]) - 1
    intersections = np.zeros((n_sets, n_sets), np.int64)
    for first, last in zip(
        *find_runs(changes(column // _COLUMNS_PER_CHUNK)), strict=True
    ):
        matrix = np.zeros((n_sets, column[last] - column[first] + 1), np.float32)
        matrix[row[first : last + 1], column[first : last + 1] - column[first]] = 1
        intersections += (matrix @ matrix.T).astype(np.int64)
    return intersections


def _find_local_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each adjacency matrix row's connected component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
