"""Tests for benchmark leak detection against a brute-force sliding-window search."""

from __future__ import annotations

import random

import pytest

from tailrace.llm.decontamination import MatchConfig, drop_contaminated, find_leaks
from tests.llm.corpus import (
    BLANK_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    replace_words,
    text,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, values

BENCHMARK_ITEMS = [
    words(("item", n), size) for n, size in enumerate([5, 14, 37, 59, 59, 150])
]


def benchmark(spark, rows=None):
    rows = enumerate(map(text, BENCHMARK_ITEMS)) if rows is None else rows
    return make_df(spark, rows, "item_id bigint, text string")


def best_similarity(doc: list[str], item: list[str]) -> float:
    """Return the highest Jaccard similarity between `item` and any window of `doc`.

    No two items share a shingle, so all weights are equal.
    """

    def shingles(sequence):
        return set(zip(*(sequence[n:] for n in range(5)), strict=False))

    windows = (
        shingles(doc[n : n + len(item)]) for n in range(len(doc) - len(item) + 1)
    )
    target = shingles(item)
    return max(
        (len(window & target) / len(window | target) for window in windows), default=0
    )


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(radius=64, shard_bytes=2_000)]
)
def test_find_leaks_matches_brute_force(small, matching):
    rng, texts = random.Random(1), []
    for n in range(150):
        item = BENCHMARK_ITEMS[n % len(BENCHMARK_ITEMS)]
        mutated = replace_words(item, rng.sample(range(len(item)), rng.randrange(4)), n)
        texts.append(words(n, rng.randrange(9)) + mutated + words(-n, rng.randrange(9)))
    expected = {
        (n, item_id): similarity
        for n, doc in enumerate(texts)
        for item_id, item in enumerate(BENCHMARK_ITEMS)
        if (similarity := best_similarity(doc, item)) >= 0.8
    }
    df = find_leaks(
        documents(small, enumerate(map(text, texts))), benchmark(small), matching
    )
    actual = {
        (row.doc_id, leak.item_id): leak.similarity
        for row in df.collect()
        for leak in row.leaks
    }
    assert actual == pytest.approx(expected)
    assert min(actual.values()) < 0.85


def test_handles_case_punctuation_length_and_edge_case_rows(small):
    items = [
        (1, "Die Straße, über die wir gehen"),
        (2, "Rare pair"),
        (None, text(BENCHMARK_ITEMS[1])),
    ]
    items += [(3, text(BENCHMARK_ITEMS[2]))] * 2 + [
        (4, text(BENCHMARK_ITEMS[2])),
        (5, None),
        (6, "?!"),
    ]
    rows = [
        (1, "Zitat: „DIE STRASSE – ÜBER die wir\ngehen!!“"),
        *[(2, "a rare, PAIR")] * 2,
        (None, text(BENCHMARK_ITEMS[1])),
        (3, text(words(3, 400_000), BENCHMARK_ITEMS[2] * 200)),
        (4, text(BENCHMARK_ITEMS[2][:20])),
        (5, text(BENCHMARK_ITEMS[2][20:])),
        *enumerate(BLANK_TEXTS, start=6),
    ]
    docs = with_conflicting_columns(documents(small, rows))
    actual = find_leaks(
        docs, with_conflicting_columns(benchmark(small, items))
    ).collect()
    assert [[leak[:3] for leak in row.leaks] for row in actual] == [
        [(1, 1, 6)],
        *[[(2, 1, 2)]] * 2,
        [(None, 0, 14)],
        [(3, 400_000, 37), (4, 400_000, 37)],
        *[[]] * 5,
    ]
    clean_rows = drop_contaminated(docs, benchmark(small, items)).collect()
    assert [row.doc_id for row in clean_rows] == [4, 5, 6, 7, 8]
    assert_conflicting_columns_preserved(clean_rows)


def test_detects_document_that_is_a_slightly_truncated_item(small):
    item = BENCHMARK_ITEMS[3]
    texts = [item[:-1], item[11:], item[12:], [*item[3:-3], "more"], item[:3]]
    actual = find_leaks(
        documents(small, enumerate(map(text, texts))), benchmark(small)
    ).collect()
    assert [[(*leak[:3], leak.similarity) for leak in row.leaks] for row in actual] == [
        [(3, 0, 58, 54 / 55)],
        [(3, 0, 48, 44 / 55)],
        [],
        [(3, 0, 54, 49 / 56)],
        [],
    ]


def test_ignores_template_shared_by_all_items(small):
    template = words("template", 90)
    items = [(n, text(template, words(n, 8))) for n in range(30)]
    docs = documents(small, [(1, text(template, words("other", 8))), (2, items[7][1])])
    actual = find_leaks(docs, benchmark(small, items))
    assert values(actual.selectExpr("leaks.item_id AS ids"), "ids") == [[], [7]]


def test_detects_repetitive_item_in_long_repetitive_text(small):
    docs = documents(
        small, [(1, "oh " + "la " * 300_000), (2, "la " * 20), (3, "la " * 30)]
    )
    actual = find_leaks(docs, benchmark(small, [(7, "la " * 30)])).collect()
    assert [row.leaks for row in actual] == [
        [(7, 1, 30, 0, 1.0)],
        [],
        [(7, 0, 30, 0, 1.0)],
    ]


def test_empty_benchmark_drops_no_documents(small):
    docs = documents(small, [(1, "a b c d e")])
    assert drop_contaminated(docs, benchmark(small, [])).count() == 1
