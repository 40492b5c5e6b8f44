"""Tests for bit-sliced top-k search against brute-force dot products."""

from __future__ import annotations

import math
import random

import pytest

from tailrace.llm.bit_slices import BitSlicedIndex
from tests.llm.corpus import with_conflicting_columns
from tests.support import bag, make_df

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(
    rows: list[tuple], queries: list[tuple], k: int, skip_own_id: bool
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (
                -sum(
                    math.floor(256 * x) * math.floor(256 * y)
                    for x, y in zip(query, vector)
                ),
                vec_id,
            )
            for vec_id, vector in rows
            if not skip_own_id or vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], start=1)
        results += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return results


@pytest.mark.parametrize(
    "components",
    [[n / 997 for n in range(-997, 997)], [-0.001, 0.0, 0.004], [-1e6, -3.5, 0.0, 1e6]],
    ids=["fine", "ties", "wide"],
)
def test_top_k_returns_highest_scores_and_breaks_ties_by_lowest_id(small, components):
    rng = random.Random(1)
    rows = [
        (n, rng.choices(components, k=9)) for n in rng.sample(range(-200, 200), 400)
    ]
    index = BitSlicedIndex.build(make_df(small, rows, VECTOR_SCHEMA), block_rows=150)
    actual = index.top_k(
        make_df(small, rows[::10], VECTOR_SCHEMA), 7, skip_own_id=True, block_queries=15
    )
    assert bag(actual) == bag(brute_force_top_k(rows, rows[::10], 7, skip_own_id=True))


def test_top_k_handles_edge_case_vectors_and_fewer_rows_than_k(small):
    valid = [
        (1, [0.5, -0.5]),
        (1, [0.25, 0.0]),
        (2, []),
        (3, [0.0, 0.0]),
        (4, [-0.1] * 3_000),
    ]
    invalid = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (9, [1e30]),
    ]
    vectors = with_conflicting_columns(
        make_df(small, [*valid, valid[0], *invalid, (None, [1.0])], VECTOR_SCHEMA)
    )
    actual = BitSlicedIndex.build(vectors, block_rows=1).top_k(vectors, 9)
    assert bag(actual) == bag(brute_force_top_k(valid, valid, 9, skip_own_id=False))
