"""Tests for executor-side kernels against pure-Python reference implementations."""

from __future__ import annotations

import math
from collections import Counter
from functools import cache
from itertools import combinations, pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tailrace.llm import decontamination, lattice
from tailrace.llm.arrays import RaggedArray, sizes_to_bounds
from tailrace.llm.chaining import Aligner, Match, chains, drop_redundant_matches
from tailrace.llm.decontamination import HammingIndex
from tailrace.llm.kneser_ney import TOKEN_BITS, ClassModels
from tailrace.llm.language import SuffixAutomaton
from tailrace.llm.lattice import BOUNDARY, Vocabulary
from tailrace.llm.passages import find_minimizers
from tailrace.llm.words import Words, hash_shingles
from tests.llm.corpus import split

no_deadline = settings(deadline=None, derandomize=True, database=None)


@no_deadline
@given(
    st.lists(st.text("aA\x00É \n\x0b\xa0", max_size=40), min_size=1), st.integers(1, 5)
)
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, length):
    tokenized = Words.split([text.encode() for text in texts])
    assert tokenized.spelled().to_pylist() == [
        word for text in texts for word in split(text)
    ]
    pairs = set()
    for tokens, hashes in zip(
        map(split, texts), hash_shingles(tokenized.hashes(), length), strict=True
    ):
        starts = range(max(len(tokens) - length + 1, bool(tokens)))
        pairs |= set(
            zip(
                (tuple(tokens[n : n + length]) for n in starts),
                hashes.tolist(),
                strict=True,
            )
        )
    assert (
        len(pairs)
        == len(dict(pairs))
        == len({shingle_hash for _, shingle_hash in pairs})
    )


@no_deadline
@given(st.lists(st.lists(st.integers(0, 5)), min_size=1), st.integers(1, 6))
def test_minimizers_are_window_minima_within_each_row(rows, window):
    hashes = RaggedArray(
        np.array(sum(rows, []), np.uint64), sizes_to_bounds([len(row) for row in rows])
    )
    expected = {
        row_start + pos
        for row, row_start in zip(rows, hashes.bounds, strict=False)
        for window_start in range(len(row) - window + 1)
        for pos in range(window_start, window_start + window)
        if row[pos] == min(row[window_start : window_start + window])
    }
    assert set(find_minimizers(hashes, window)) == expected


@no_deadline
@given(st.text("abc", min_size=1), st.text("abcd", min_size=1))
def test_suffix_automaton_phrase_count_matches_greedy_parse(reference, text):
    phrases, suffix = 0, text
    while suffix:
        longest = max(n for n in range(len(suffix) + 1) if suffix[:n] in reference)
        phrases, suffix = phrases + 1, suffix[max(longest, 1) :]
    padded_bytes = np.frombuffer(text.encode() + bytes(3), np.uint8)[:, None]
    assert SuffixAutomaton.of(reference.encode()).count_phrases(padded_bytes) == [
        phrases
    ]


@no_deadline
@given(
    st.sets(
        st.builds(Match, *[st.integers(0, 30)] * 2, st.integers(1, 8)),
        min_size=1,
        max_size=7,
    )
)
def test_first_chain_is_highest_scoring_collinear_subset(matches):
    def score(chain):
        gaps = [(b.x - a.x_end, b.y - a.y_end) for a, b in pairwise(chain)]
        if any(min(gap) < 0 for gap in gaps):
            return -math.inf
        return sum(match.length for match in chain) - 0.25 * sum(map(sum, gaps))

    actual = list(chains(list(matches), 0.25))
    subsets = (
        subset
        for n in range(len(matches))
        for subset in combinations(sorted(matches), n + 1)
    )
    assert score(actual[0]) == max(map(score, subsets))
    assert sorted(sum(actual, [])) == sorted(matches)
    assert all(score(chain) > -math.inf for chain in actual)

    def count_coverage(subset):
        return Counter(x for match in subset for x in range(match.x, match.x_end))

    coverage = count_coverage(drop_redundant_matches(list(matches)))
    assert (
        coverage.keys() == count_coverage(matches).keys()
        and max(coverage.values()) <= 2
    )


@no_deadline
@given(*[st.lists(st.integers(0, 2), max_size=20)] * 4)
def test_alignment_contains_seed_and_never_undercounts_edits(
    prefix, suffix, src_prefix, src_suffix
):
    def edit_distance(left, right):
        @cache
        def dist(i, j):
            if i == len(left) or j == len(right):
                return len(left) - i + len(right) - j
            return min(
                dist(i + 1, j + 1) + (left[i] != right[j]),
                dist(i + 1, j) + 1,
                dist(i, j + 1) + 1,
            )

        return dist(0, 0)

    seed = list(range(10, 20))
    words = prefix + seed + suffix
    source = src_prefix + seed + src_suffix
    parts = Aligner(0.8, 4).align(words, source, [(len(prefix), len(src_prefix))])
    assert any(
        part.x <= len(prefix) and len(prefix) + 10 <= part.x_end for part in parts
    )
    for part in parts:
        assert (
            edit_distance(words[part.x : part.x_end], source[part.y : part.y_end])
            <= part.edits
        )
        assert part.matches >= 0.8 * (part.matches + part.edits)


@pytest.mark.parametrize("pairs_at_once", [7, 10**6])
@pytest.mark.parametrize("radius", [0, 7, 8, 15, 19, 23])
def test_hamming_index_finds_all_neighbours_within_radius(
    monkeypatch, radius, pairs_at_once
):
    monkeypatch.setattr(decontamination, "_PAIRS_AT_ONCE", pairs_at_once)
    rng = np.random.default_rng(radius)
    stored = rng.integers(0, 2**64, 60, np.uint64)
    flip_mask = rng.random((600, 64)) < rng.random((600, 1)) * (radius + 1) / 40
    queries = (
        np.tile(stored, 10) ^ np.packbits(flip_mask, axis=1).view(np.uint64).ravel()
    )
    expected = [
        (n, entry, distance)
        for n, fingerprint in enumerate(queries.tolist())
        for entry in range(1, 60, 2)
        if (distance := (fingerprint ^ int(stored[entry])).bit_count()) <= radius
    ]
    index = HammingIndex(stored, np.arange(60) % 2, radius)
    assert expected and list(index.near(queries, 1)) == expected


@pytest.mark.parametrize("radius", [3, 8, 19])
def test_hamming_index_finds_neighbours_with_bit_flips_spread_across_blocks(radius):
    flips_per_block = np.array(
        [flips for flips in product(range(4), repeat=8) if sum(flips) == radius]
    )
    queries = (2**flips_per_block - 1).astype(np.uint8).view(np.uint64).ravel()
    index = HammingIndex(np.zeros(1, np.uint64), np.zeros(1, int), radius)
    assert list(index.near(queries, 0)) == [(n, 0, radius) for n in range(len(queries))]


@no_deadline
@given(
    st.dictionaries(
        st.text(f"ab{BOUNDARY}", min_size=1, max_size=4), st.floats(-9, -1)
    ),
    st.lists(st.text("abé語", min_size=1, max_size=8)),
)
def test_forward_algorithm_sums_over_all_segmentations(pieces, words):
    def marginal(suffix):
        if not suffix:
            return 1.0
        scores = {suffix[0]: -7.0 * len(suffix[0].encode())} | pieces
        prefixes = (piece for piece in scores if suffix.startswith(piece))
        return sum(
            math.exp(scores[piece]) * marginal(suffix[len(piece) :])
            for piece in prefixes
        )

    expected = [math.log10(marginal(BOUNDARY + word)) for word in words]
    assert Vocabulary(pieces, -7.0).log10_probabilities(words) == pytest.approx(
        expected
    )


def test_scores_word_longer_than_chunk_without_underflow_or_truncation(monkeypatch):
    monkeypatch.setattr(lattice, "_CELLS_AT_ONCE", 32)
    vocabulary = Vocabulary(
        {BOUNDARY: 0.0, "a": math.log(0.1), "aa": math.log(0.01)}, -9.0
    )
    # All segmentations of n letters are equally likely, and their count is a Fibonacci number.
    fibonacci = [1, 1]
    while len(fibonacci) <= 1_000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    scores = vocabulary.log10_probabilities(["a" * n for n in (3, 1_000, 40)])
    assert scores == pytest.approx(
        [math.log10(fibonacci[n]) - n for n in (3, 1_000, 40)]
    )


@no_deadline
@given(st.lists(st.lists(st.tuples(*[st.integers(0, 3)] * 3)), min_size=2, max_size=2))
def test_kneser_ney_probabilities_are_positive_and_sum_to_one(classes):
    def pack(ngrams):
        return np.array(
            [(a << TOKEN_BITS | b) << TOKEN_BITS | c for a, b, c in ngrams], np.int64
        )

    models = ClassModels(
        [np.unique(pack(ngrams), return_counts=True) for ngrams in classes], 3, 5
    )
    for label, a, b in np.ndindex(2, 5, 5):
        probs = models.probabilities(label, pack((a, b, c) for c in range(5)))
        assert probs.min() > 0 and probs.sum() == pytest.approx(1)


def test_empty_class_backs_off_to_shared_continuation_probabilities():
    """Token 1 is frequent but has one context; token 2 is rare but has three."""
    bigrams = np.array(
        [0 << TOKEN_BITS | 1, *(context << TOKEN_BITS | 2 for context in (1, 2, 3))]
    )
    models = ClassModels(
        [(bigrams, np.array([99, 1, 1, 1])), (bigrams[:0], bigrams[:0])], 2, 4
    )
    expected = [0.75 * 2 / 4 / 4 + discounted / 4 for discounted in (0, 0.25, 2.25, 0)]
    assert models.probabilities(1, np.arange(4)) == pytest.approx(expected)
