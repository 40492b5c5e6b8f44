"""Tests for the metric-space Jaccard similarity join against an all-pairs comparison."""

from __future__ import annotations

import random

import pytest

from tailrace.llm import jaccard
from tailrace.llm.components import find_component_roots
from tailrace.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_jaccard_components,
)
from tests.llm.corpus import (
    BLANK_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    replace_words,
    split,
    text,
    with_conflicting_columns,
    words,
)
from tests.support import bag, capture_return_values, make_df


def brute_force_clusters(
    texts: dict[int, str | None], percent: int = 80, length: int = 5
) -> list[tuple]:
    shingles = {
        doc_id: {
            tuple(tokens[n : n + length])
            for n in range(max(len(tokens) - length + 1, bool(tokens)))
        }
        for doc_id, tokens in ((doc_id, split(doc)) for doc_id, doc in texts.items())
    }
    neighbours = {
        a: [
            b
            for b, y in shingles.items()
            if x and a != b and 100 * len(x & y) >= percent * len(x | y)
        ]
        for a, x in shingles.items()
    }
    roots: dict[int, int] = {}
    for root in sorted(shingles):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return [
        (doc_id, len(doc_shingles), roots[doc_id], len(neighbours[doc_id]))
        for doc_id, doc_shingles in shingles.items()
    ]


def make_edge_case_corpus() -> dict[int, str | None]:
    rng = random.Random(3)
    chain = words(1, 260)
    dense = words(2, 300)
    book = words(3, 3_000)
    lines = [words(("line", n), 12) for n in range(8)]
    texts = [
        *(text(chain[start : start + 100]) for start in range(0, 160, 8)),
        *(
            text(replace_words(dense, rng.sample(range(300), n % 9), n))
            for n in range(60)
        ),
        *(text(*rng.sample(lines, 2), words(n, n % 3)) for n in range(70)),
        *(text(words(4, count)) for count in (14, 12, 11)),
        *[
            "One Two",
            "one\ttwo",
            "two one",
            "É",
            "é",
            "a a a a a",
            "a a a a a a a",
            "a a a a",
        ],
        *BLANK_TEXTS * 2,
    ]
    rng.shuffle(texts)
    # The book comes first and contains all of an excerpt's shingles, yet its pivot is far from
    # the excerpt in Jaccard distance.
    excerpts = [
        text(book[start : start + size])
        for start in range(0, 900, 60)
        for size in (50, 55)
    ]
    return dict(enumerate([text(book), *texts, *excerpts], start=-5))


def test_finds_all_similar_pairs_with_recursion_cores_and_tiles(splitting, monkeypatch):
    texts = make_edge_case_corpus()
    levels = capture_return_values(jaccard, "_cells", monkeypatch)
    actual = find_jaccard_components(
        documents(splitting, texts.items()), SimilarityConfig(task_load=15_000)
    )
    assert bag(actual) == bag(brute_force_clusters(texts))
    assert len(levels) > 1


@pytest.mark.parametrize(("percent", "length"), [(40, 2), (75, 1)])
def test_matches_brute_force_on_tiny_vocabulary_with_high_overlap(
    small, percent, length
):
    rng = random.Random(percent)
    texts = {
        n: text(rng.choices("abcdefghijkl"[: 12 // length], k=n % 15))
        for n in range(150)
    }
    actual = find_jaccard_components(
        documents(small, texts.items()), SimilarityConfig(length, percent / 100)
    )
    assert bag(actual) == bag(brute_force_clusters(texts, percent, length))


def test_keeps_one_row_per_cluster_with_edge_case_rows(small):
    long = words(1, 400_000)
    other = text(words(2, 30))
    rows = [(1, text(long)), (2, text(replace_words(long, range(0, 400_000, 100))))]
    rows += [
        (3, text(long[:200_000], words(3, 200_000))),
        (4, other),
        (4, other),
        (5, other),
    ]
    rows += [
        (6, "zz"),
        (6, other),
        (6, None),
        (None, other),
        (7, None),
        (8, None),
        (9, ""),
    ]
    actual = drop_near_duplicates(
        with_conflicting_columns(documents(small, rows))
    ).collect()
    assert bag((row.doc_id,) for row in actual) == bag(zip([1, 3, 4, 6, None, 7, 8, 9]))
    assert [row.text for row in actual if row.doc_id == 6] == ["zz"]
    assert_conflicting_columns_preserved(actual)


def test_finds_connected_components_of_shuffled_path_and_star_graphs(splitting, folder):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, n) for n in range(100, 120)),
        (7, 7),
    ]
    roots = find_component_roots(
        make_df(splitting, edges, "a bigint, b bigint"), folder
    )
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 120), 999], 100
    )
    assert bag(roots) == bag(expected.items())
