"""Tests for document likelihood scoring against pure-Python reference implementations."""

from __future__ import annotations

import math
import os
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tailrace.llm.lattice import BOUNDARY, Vocabulary, load_sentencepiece_scores
from tailrace.llm.likelihood import count_words, fit_vocabulary, score_likelihood
from tailrace.llm.queries import VOCABULARY_FILE, likelihoods
from tests.llm.corpus import (
    BLANK_TEXTS,
    documents,
    split,
    text,
    with_conflicting_columns,
    words,
)
from tests.support import make_arrow_table

VOCABULARY = Vocabulary(
    {BOUNDARY: -1.0, f"{BOUNDARY}a": -2.0, "a": -2.0, "b": -2.5, "ab": -3.0}, -8
)
TRAINING_TEXTS = ["a a A ab\nÉ", "b a é", "b a é", None, text(words(1, 50, "ab"))]


@pytest.mark.parametrize(
    ("training", "broadcast_words"),
    [(TRAINING_TEXTS, 2), (TRAINING_TEXTS, 99), ([], 2)],
)
def test_edge_case_scores_are_independent_of_broadcast_size(
    small, training, broadcast_words
):
    rows = [*[(1, "AB ab é unseen")] * 3, (1, "é é"), (None, "É b"), (None, "a\x00b")]
    rows += [
        (2, text(words(2, 300_000, "ab"))),
        (3, "ab" * 3_000),
        *enumerate(BLANK_TEXTS, start=4),
    ]
    counts = Counter(token for doc in training for token in [*split(doc), None])
    eos_prob = (len(training) + 1) / (counts.total() + 2)
    n_words = counts.total() - len(training)
    backoff_mass = 0.75 * len(counts.keys() - {None}) + 1

    def score_word(word, subword_score):
        if word not in counts:
            return subword_score + math.log10(backoff_mass / (n_words + 1))
        return math.log10(
            (counts[word] - 0.75 + backoff_mass * 10**subword_score) / (n_words + 1)
        )

    def build_expected_row(doc_id, doc):
        doc_counts = Counter(split(doc))
        tokens = [*doc_counts.elements(), None]
        subword_scores = VOCABULARY.log10_probabilities(
            [w.decode() for w in doc_counts]
        )
        lattice_score = sum(
            doc_counts[w] * score_word(w, p)
            for w, p in zip(doc_counts, subword_scores, strict=True)
        )
        base = sum(
            math.log10((counts[t] + 1) / (counts.total() + len(counts) + 1))
            for t in tokens
        )
        score = (
            lattice_score
            + doc_counts.total() * math.log10(1 - eos_prob)
            + math.log10(eos_prob)
        )
        return (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            base,
            score,
        )

    word_counts = count_words(documents(small, enumerate(training)))
    docs = with_conflicting_columns(documents(small, rows))
    actual = score_likelihood(
        docs, VOCABULARY, word_counts, broadcast_words=broadcast_words
    ).collect()
    assert word_counts.n_tokens == counts.total()
    assert sorted((row[:5] for row in actual), key=str) == [
        pytest.approx(row)
        for row in sorted((build_expected_row(*row) for row in rows), key=str)
    ]


@pytest.mark.parametrize("training", [[*TRAINING_TEXTS[:4], "abab ba語 aab"], []])
def test_fit_vocabulary_matches_brute_force_expectation_maximization(small, training):
    prior = {
        BOUNDARY: 0.2,
        f"{BOUNDARY}a": 0.1,
        "a": 0.2,
        "b": 0.2,
        "ab": 0.1,
        "c": 0.1,
        None: 0.1,
    }

    def list_segmentations(suffix, probs):
        """Return (probability, pieces) per segmentation. None represents all 256 fallback bytes."""
        if not suffix:
            return [(1.0, [])]
        heads = [(p, probs[p], [p]) for p in prior if p and suffix.startswith(p)]
        if suffix[0] not in prior:
            n_bytes = len(suffix[0].encode())
            heads.append((suffix[0], (probs[None] / 256) ** n_bytes, [None] * n_bytes))
        return [
            (prob * tail_prob, pieces + tail_pieces)
            for head, prob, pieces in heads
            for tail_prob, tail_pieces in list_segmentations(suffix[len(head) :], probs)
        ]

    def marginal(word, probs):
        return sum(prob for prob, _ in list_segmentations(BOUNDARY + word, probs))

    probs = prior
    for _ in range(3):
        counts = Counter()
        for word in {word.decode() for doc in training for word in split(doc)}:
            for prob, pieces in list_segmentations(BOUNDARY + word, probs):
                for piece in pieces:
                    counts[piece] += prob / marginal(word, probs)
        # Two-byte and three-byte characters count as two distinct piece types.
        n_types = sum(min(n, 1 if piece else 2) for piece, n in counts.items()) + 1
        probs = {
            p: (counts[p] + n_types * prior[p]) / (counts.total() + n_types)
            for p in prior
        }

    vocabulary = Vocabulary(
        {p: math.log(prior[p]) for p in prior if p}, math.log(0.1 / 256)
    )
    fitted = fit_vocabulary(
        vocabulary, count_words(documents(small, enumerate(training)))
    )
    query_words = ["a", "abab", "bba", "cab", "éx語"]
    expected = [math.log10(marginal(word, probs)) for word in query_words]
    assert fitted.log10_probabilities(query_words) == pytest.approx(expected)


def test_expected_counts_are_unchanged_when_word_exceeds_chunk_size(monkeypatch):
    query_words = ["ab" * 500, "ba", "aéb" * 20]
    nodes, counts = VOCABULARY.expected_uses(query_words)
    monkeypatch.setattr("tailrace.llm.lattice._CELLS_AT_ONCE", 32)
    assert VOCABULARY.expected_uses(query_words) == (
        pytest.approx(nodes),
        pytest.approx(counts),
    )


def test_held_out_texts_benefit_from_training_without_leaking_into_it(small, tmp_path):
    def score_corpus(name, texts):
        (tmp_path / name).mkdir()
        table = make_arrow_table(list(texts.items()), "doc_id bigint, text string")
        pq.write_table(table, tmp_path / name / "documents.parquet")
        return {
            row.doc_id: row
            for row in likelihoods(small, str(tmp_path / name)).collect()
        }

    texts = {n: text(words(n % 5, 60), words(f"own {n}", 1)) for n in range(70)}
    rows = score_corpus("first", texts)
    held_out = [row for row in rows.values() if row.held_out]
    assert held_out and all(1.1 * row.base_score < row.score < 0 for row in held_out)

    changed_id = held_out[0].doc_id
    rescored = score_corpus(
        "second", texts | {changed_id: text(words("other", 500, "xyz"))}
    )
    assert all(
        rescored[n].score == pytest.approx(rows[n].score)
        for n in texts
        if n != changed_id
    )


def test_pretrained_vocabulary_is_normalized_and_scores_real_words_higher():
    pieces, byte_score = load_sentencepiece_scores(
        Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    assert sum(map(math.exp, pieces.values())) + 256 * math.exp(
        byte_score
    ) == pytest.approx(1)
    real, scrambled = Vocabulary(pieces, byte_score).log10_probabilities(
        ["because", "ceuabse"]
    )
    assert real > pieces[f"{BOUNDARY}because"] / math.log(10) > scrambled + 3
