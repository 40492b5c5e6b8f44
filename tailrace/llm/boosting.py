"""Gradient-boosted decision trees for binary classification, using only DataFrame operations.

Features are binned by quantile, and identical binned rows are aggregated into counts. Each tree
level takes one aggregation: a histogram of gradients and Hessians per node, feature and bin. Only
that histogram is collected to the driver, which picks splits by second-order gain (Chen and
Guestrin, 2016). A trained model is evaluated as a column expression.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    expr,
    percentile_approx,
    posexplode,
)

from tailrace.sources.folders import new_scratch_folder


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. `ridge` is an L2 penalty that shrinks leaves with little data."""

    trees: int = 8
    depth: int = 3
    learning_rate: float = 0.5
    bins: int = 32
    ridge: float = 1.0


@dataclass
class Tree:
    """A tree rooted at node 1. Node n routes values <= its threshold to 2n, others to 2n + 1."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, leaf_sql: Callable[[int], str], node: int = 1) -> str:
        """Build a SQL expression that evaluates `leaf_sql` for the leaf a row reaches."""
        if node not in self.splits:
            return leaf_sql(node)
        feature, threshold = self.splits[node]
        left = self.sql(leaf_sql, 2 * node)
        right = self.sql(leaf_sql, 2 * node + 1)
        return f"IF(`{feature}` <= {threshold!r}D, {left}, {right})"


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of trees whose outputs are added to a log-odds prior."""

    prior: float
    trees: list[Tree]

    def probability(self) -> Column:
        """Return the positive-class probability. Null features follow the right branch."""
        terms = [
            tree.sql(lambda node, tree=tree: f"{tree.values[node]!r}D")
            for tree in self.trees
        ]
        return 1 / (1 + exp(-expr(" + ".join([f"{self.prior!r}D", *terms]))))


def fit_trees(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    config: BoostingConfig = BoostingConfig(),
) -> BoostedTrees:
    """Fit boosted trees that minimise log loss on a boolean `label`, ignoring null labels.

    With only one class, the model is just its prior. With no rows, it predicts 0.5.
    """
    labelled_df = df.dropna(subset=label)
    df = labelled_df.select(*(col(name).cast("double") for name in features), label)
    quantile_levels = [i / config.bins for i in range(config.bins + 1)]
    with new_scratch_folder(df.sparkSession, "boosting").draft() as scratch:
        df = (scratch / "rows").save(df)
        n_rows, n_positive, *quantiles = df.agg(
            count("*"),
            count_if(label),
            *(percentile_approx(f, quantile_levels) for f in features),
        ).first()
        model = BoostedTrees(math.log((n_positive + 1) / (n_rows - n_positive + 1)), [])
        if n_positive in (0, n_rows):
            return model
        binned_features = map(_round_up_to_quantile, features, quantiles)
        counts = (count("*").alias("_n"), count_if(label).alias("_positive"))
        binned_df = (scratch / "cells").save(df.groupBy(*binned_features).agg(*counts))
        for _ in range(config.trees):
            tree = _grow_tree(binned_df, features, model, config)
            if not tree.splits:
                break
            model.trees.append(tree)
        return model


def _round_up_to_quantile(feature: str, quantiles: list[float] | None) -> Column:
    """Round a value up to the nearest quantile, which keeps it on the same side of every split."""
    when_clauses = " ".join(
        f"WHEN `{feature}` <= {q!r}D THEN {q!r}D" for q in sorted({*(quantiles or [0])})
    )
    return expr(f"CASE {when_clauses} ELSE double('inf') END").alias(feature)


def _grow_tree(
    binned_df: DataFrame,
    features: Sequence[str],
    model: BoostedTrees,
    config: BoostingConfig,
) -> Tree:
    """Fit one tree to the residuals of `model`, level by level."""
    predictions_df = binned_df.withColumn("_p", model.probability())
    tree = Tree()
    for depth in range(config.depth):
        histogram_df = (
            predictions_df.withColumn("_node", expr(tree.sql(str)))
            .filter(col("_node") >= 2**depth)
            .select("*", posexplode(array(*features)).alias("_feature", "_value"))
            .groupBy("_node", "_feature", "_value")
            .agg(expr("sum(_n * _p - _positive)"), expr("sum(_n * _p * (1 - _p))"))
        )
        splits = _find_best_splits(histogram_df.collect(), config.ridge)
        if not splits:
            break
        for node, (_, feature, threshold, steps) in splits.items():
            tree.splits[node] = (features[feature], threshold)
            for child, step in enumerate(steps, start=2 * node):
                tree.values[child] = round(config.learning_rate * step, 6)
    return tree


def _find_best_splits(histogram: list[Row], ridge: float) -> dict[int, tuple]:
    """Return (gain, feature, threshold, child Newton steps) for each node with a positive gain.

    Gains are rounded so that Spark's summation order cannot affect tie-breaking.
    """
    feature_bins = defaultdict(list)
    for node, feature, *bin_stats in sorted(histogram):
        feature_bins[node, feature].append(bin_stats)
    best_splits: dict[int, tuple] = {}
    for (node, feature), bins in feature_bins.items():
        thresholds, gradients, hessians = zip(*bins, strict=True)
        grad_sum, hess_sum = sum(gradients), sum(hessians)
        for threshold, g, h in zip(
            thresholds[:-1], accumulate(gradients), accumulate(hessians)
        ):
            children = [(g, h + ridge), (grad_sum - g, hess_sum - h + ridge)]
            gain = round(
                sum(g * g / h for g, h in children) - grad_sum**2 / (hess_sum + ridge),
                4,
            )
            if gain > best_splits.get(node, (0,))[0]:
                best_splits[node] = (
                    gain,
                    feature,
                    threshold,
                    [-g / h for g, h in children],
                )
    return best_splits
