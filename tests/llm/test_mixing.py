"""Tests for source mixing: target sizes, full copies, sample size and inclusion probabilities."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tailrace.llm import mixing
from tailrace.llm.frames import word_count
from tailrace.llm.mixing import (
    MixConfig,
    expand_copies,
    plan_mix,
    weights_from_table,
    round_robin_weights,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import bag, make_df

DOC_LENGTH_SCHEMA = "doc_id bigint, source string, length bigint"


def test_targets_are_capped_redistributed_and_met_regardless_of_bins_and_row_order(
    small, monkeypatch
):
    rng = random.Random(1)
    counts = {"B": 20, "a": 900, "é": 300, None: 400}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(n, source, rng.randint(1, 60)) for n, source in enumerate(sources)]
    config = MixConfig(round_robin_weights([3, 1, 2]), total_share=1.0)
    actual = plan_mix(
        make_df(small, rows, DOC_LENGTH_SCHEMA), config, col("length")
    ).collect()

    sizes = {
        source: sum(row[2] for row in rows if row[1] == source) for source in counts
    }
    unit = (sum(sizes.values()) - 2 * sizes["B"]) / 6
    for source, target in {
        "B": 2 * sizes["B"],
        "a": unit,
        "é": 2 * unit,
        None: 3 * unit,
    }.items():
        source_rows = [row for row in actual if row.source == source]
        assert all(
            row[4:6] == (sizes[source], pytest.approx(target)) for row in source_rows
        )
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= 30
        assert {row.copies - target // sizes[source] for row in source_rows} <= {0, 1}
    assert max(row.copies for row in actual) == 2

    monkeypatch.setattr(mixing, "RANK_BINS", 1)
    assert bag(
        plan_mix(make_df(small, rows[::-1], DOC_LENGTH_SCHEMA), config, col("length"))
    ) == bag(actual)


def test_sample_has_fixed_size_and_probabilities_proportional_to_importance(small):
    importances = [1] * 30_000 + [5] * 10_000 + [100] * 4 + [None] * 50
    rows = [(n, "only", importance) for n, importance in enumerate(importances)]
    samples = []
    for seed in (0, 1):
        config = MixConfig(
            round_robin_weights([1]), total_share=8_040 / len(rows), seed=seed
        )
        plan_df = plan_mix(
            make_df(small, rows, DOC_LENGTH_SCHEMA),
            config,
            lit(1),
            lambda _: col("length"),
        )
        samples.append(expand_copies(plan_df).collect())
        counts = Counter(row.length for row in samples[-1])
        assert (counts.total(), counts[100], counts[None]) == (8_040, 4, 0)
        assert (counts[1], counts[5]) == pytest.approx((3_000, 5_000), rel=0.05)
    assert bag(samples[0]) != bag(samples[1])


def test_mixes_edge_case_rows_using_weights_from_table(small):
    rows = [
        (1, "a", "w " * 400_000),
        *[(2, "a", "x y")] * 2,
        (None, "a", "z"),
        (3, "a", None),
    ]
    rows += [(4, "unweighted", "x"), (5, "blank", " "), (6, None, "x y z")]
    weights_df = make_df(
        small, [("a", 1), ("blank", 1), (None, 9)], "source string, weight int"
    )
    docs = with_conflicting_columns(
        make_df(small, rows, "doc_id bigint, source string, text string")
    )
    plan_df = plan_mix(
        docs,
        MixConfig(weights_from_table(weights_df), 9.0, max_copies=3),
        word_count(col("text")),
    )
    actual = expand_copies(plan_df).drop("text").collect()
    expected = [(doc_id, copy) for doc_id in (1, 2, 2, None, 6) for copy in (1, 2, 3)]
    assert bag((row.doc_id, row.copy) for row in actual) == bag(expected)
    assert_conflicting_columns_preserved(
        actual, replaced=["size", "source_size", "copies"]
    )
