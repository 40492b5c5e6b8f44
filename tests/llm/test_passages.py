"""Tests for passage deduplication: remove repeats, keep first occurrences and all other text."""

from __future__ import annotations

import random

import pytest

from tailrace.llm.passages import PassageConfig, remove_passages, find_repeated_passages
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

PASSAGE = words("passage", 120)
PIECED = words("pieced", 52)
LONG = words("long", 400_000)
NEAR_DUPLICATE_PASSAGE = (
    replace_words(PASSAGE[:40], [14, 30]) + ["inserted"] + PASSAGE[40:80] + PASSAGE[82:]
)
ROWS = [
    (1, text(words(1, 30), PASSAGE, words(-1, 30))),
    (2, f"  Kept,\tas it is: {text(PASSAGE).upper()}\n\nand so is this. "),
    (3, text(words(3, 20), NEAR_DUPLICATE_PASSAGE, words(-3, 20))),
    (4, text(words(4, 9), PASSAGE[5:54], words(-4, 9))),
    (5, text(words(5, 9), PASSAGE[5:55])),
    (6, text(PASSAGE[:55], words(6, 30), PASSAGE[60:], PASSAGE[:50])),
    (7, text(words(7, 60) * 3)),
    (8, text(PIECED[:40])),
    (9, text(PIECED[12:])),
    (10, text(PIECED)),
    (11, text(["own"], PIECED)),
    (12, text(LONG)),
    (13, text(words(13, 300_000), LONG[-70:], ["end"])),
    (14, "la " * 90),
    (15, "la " * 200),
    *[(16, text(PASSAGE))] * 2,
    (17, text(["zz"], PASSAGE)),
    (17, text(["aa"], PASSAGE)),
    (None, text(PASSAGE)),
    *enumerate(BLANK_TEXTS * 2, start=20),
    *((n, text(words(n, 5), PASSAGE[30:100], words(-n, 5))) for n in range(100, 130)),
]


@pytest.fixture(scope="module")
def result(splitting):
    docs = with_conflicting_columns(documents(splitting, ROWS))
    rows = remove_passages(docs, find_repeated_passages(docs)).collect()
    assert len(rows) == len(ROWS)
    assert_conflicting_columns_preserved(rows, replaced=["passages"])
    return lambda doc_id: [row for row in rows if row.doc_id == doc_id]


def test_first_occurrences_and_clean_documents_are_unchanged(result):
    for doc_id in (1, 4, 7, 8, 9, 10, 12, 14, None, *range(20, 26)):
        [row] = result(doc_id)
        assert (row.text, row.n_removed, row.passages) == (dict(ROWS)[doc_id], 0, [])
        assert row.has_repeat == (doc_id in (1, 10, 12, 14))


def test_removes_passage_at_word_boundaries_and_preserves_remaining_bytes(result):
    [row] = result(2)
    assert (row.text, row.n_removed) == ("  Kept,\tas it is: and so is this. ", 120)
    assert row.passages == [(4, 124, 1, 30, 150, 0)]
    assert result(5)[0].text == text(words(5, 9))


def test_substitutions_insertions_and_deletions_are_aligned(result):
    [row] = result(3)
    assert row.text == text(words(3, 20), words(-3, 20))
    assert row.passages == [(20, 139, 1, 30, 150, 5)]


def test_preserves_unique_text_between_passages_from_same_source(result):
    assert result(6)[0].text == text(words(6, 30))


def test_detects_passage_composed_of_earlier_fragments(result):
    [row] = result(11)
    assert (row.text, row.passages[0].source_id) == ("own", 10)


def test_handles_long_documents_repetitive_text_and_frequent_passages(result):
    assert result(13)[0].text == text(words(13, 300_000), ["end"])
    assert result(15)[0].text == ""
    assert all(
        result(n)[0].text == text(words(n, 5), words(-n, 5)) for n in range(100, 130)
    )


def test_rows_with_duplicate_ids_change_only_if_they_match_searched_text(result):
    assert [row.text for row in result(16)] == ["", ""]
    assert sorted(row.text for row in result(17)) == [text(["aa"], PASSAGE), "zz"]


def test_no_long_ngram_remains_in_multiple_overlapping_documents(small):
    rng = random.Random(2)
    lines = [words(n, 3 + n) for n in range(7)]
    texts = {n: text(*rng.choices(lines, k=9)) for n in range(60)}
    docs = documents(small, texts.items())
    config = PassageConfig(24, min_identity=1, min_chain_words=12)
    first_doc_ids: dict[tuple, int] = {}
    retained_doc_ids: dict[tuple, int] = {}
    for row in sorted(
        remove_passages(docs, find_repeated_passages(docs, config)).collect()
    ):
        tokens = split(texts[row.doc_id])
        removed = {
            n
            for passage in row.passages
            for n in range(passage.first_word, passage.end_word)
        }
        repeated = set()
        for span in (range(n, n + 24) for n in range(len(tokens) - 23)):
            ngram = tuple(tokens[span.start : span.stop])
            if first_doc_ids.setdefault(ngram, row.doc_id) != row.doc_id:
                repeated.update(span)
            assert (
                not removed.isdisjoint(span)
                or retained_doc_ids.setdefault(ngram, row.doc_id) == row.doc_id
            )
        assert removed <= repeated
        assert split(row.text) == [
            word for n, word in enumerate(tokens) if n not in removed
        ]
