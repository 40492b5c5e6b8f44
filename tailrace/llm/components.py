"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from tailrace.plans.skew import find_groups, salted_join
from tailrace.sources.folders import Folder


def find_component_roots(edges: DataFrame, scratch: Folder) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `edges` has two long columns. The number of iterations is polylogarithmic in the number of
    nodes, and each one is checkpointed under `scratch`. Joins on high-degree nodes are salted.
    """
    edges = _canonicalise_edges(edges)
    for step in count():
        edges = (scratch / f"step-{step}").save(edges)
        if _is_star_forest(edges):
            break
        large_star_df = (scratch / f"large-star-{step}").save(_large_star(edges))
        edges = _small_star(large_star_df)
    return edges


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger `node` to the smaller `root`; drop self-loops and duplicates."""
    endpoints = edges.columns
    oriented_df = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    return oriented_df.filter(col("node") != col("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints_df = edges.selectExpr("node", "1 AS points").union(
        edges.selectExpr("root", "0")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("n")
    )
    return degrees_df.filter("points = 1 AND n > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    joined_df = salted_join(edges, min_neighbour_df, find_groups(edges, ["root"]))
    return _canonicalise_edges(
        joined_df.select("node", coalesce("lowest", "root").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbour_df = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    joined_df = salted_join(edges, min_neighbour_df, find_groups(edges, ["node"]))
    return _canonicalise_edges(
        joined_df.select("root", "lowest").union(min_neighbour_df)
    )
