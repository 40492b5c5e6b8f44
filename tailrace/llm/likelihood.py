"""Score documents by subword lattice likelihood, alongside a unigram word-count baseline.

Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. Subword
pieces never cross word boundaries, so a text's lattice factors into one lattice per word, and its
marginal probability is the product of the per-word probabilities (see `lattice`).

Piece probabilities and the end-of-text probability are estimated from the corpus. Each corpus word
also gets a whole-word arc, weighted by its count minus `DISCOUNT`. The discounted mass is
distributed over the subword paths, so the probabilities of all possible words sum to at most 1.
The baseline has no such bound: it assigns the same probability to every unseen word regardless of
length, so it scores higher than the model on texts with many unseen words.

Every word in the corpus is counted. The most frequent words would be hot keys in a join, so they
are broadcast with their counts and lattice scores. For the remaining words, subword scores are
computed locally in each task and counts are looked up with a join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    first,
    inline,
    length,
    log10,
    size,
    struct,
    xxhash64,
)

from tailrace.llm.arrays import RaggedArray
from tailrace.llm.lattice import Vocabulary
from tailrace.llm.tasks import Columns, as_bytes, map_pieces, share, make_text_udf
from tailrace.llm.words import Words
from tailrace.sources.folders import Folder, new_scratch_folder

MAX_BROADCAST_WORD_BYTES = 128
DISCOUNT = 0.75

_PARTIAL_SCORE_SCHEMA = (
    "n_words long, n_known long, log_counts double, lattice double, "
    "rare array<struct<word binary, by_pieces double>>"
)


@dataclass(frozen=True)
class WordCounts:
    """Corpus word counts and totals. `table` holds each `word`, as bytes, and its count `n`."""

    table: DataFrame
    n_texts: int
    n_words: int
    n_distinct_words: int

    @property
    def n_tokens(self) -> int:
        """The total number of words and end-of-text tokens."""
        return self.n_words + self.n_texts

    @property
    def n_distinct_tokens(self) -> int:
        """The number of distinct words, plus the end-of-text token if the corpus has any rows."""
        return self.n_distinct_words + bool(self.n_texts)

    @property
    def left_over(self) -> float:
        """The backoff mass assigned to subword paths, out of a total of `n_words + 1`."""
        return DISCOUNT * self.n_distinct_words + 1


class _FrequentWords(NamedTuple):
    words: pa.Array
    log_counts: np.ndarray
    lattice: np.ndarray


def count_words(
    corpus: DataFrame, text_column: str = "text", folder: Folder | None = None
) -> WordCounts:
    """Count all words in the corpus and save the counts to `folder` or a new scratch folder.

    Null texts are treated as empty.
    """

    def count_batch(batch: pa.RecordBatch) -> Columns:
        value_counts = Words.split(as_bytes(batch["text"])).spelled().value_counts()
        return {"word": value_counts.field("values"), "n": value_counts.field("counts")}

    texts = corpus.select(col(text_column).cast("string").alias("text"))
    partial_counts = map_pieces(texts, count_batch, "word binary, n long")
    counts = partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
    table = (folder or new_scratch_folder(corpus.sparkSession, "word-counts")).save(
        counts
    )
    n_words, n_distinct = table.agg(F.sum("n"), count("*")).first()
    return WordCounts(table, corpus.count(), n_words or 0, n_distinct)


def fit_vocabulary(
    vocabulary: Vocabulary, counts: WordCounts, n_iterations: int = 3
) -> Vocabulary:
    """Fit the vocabulary's piece probabilities by expectation maximisation over all words.

    Each distinct word counts once, since pieces mainly model rare or unseen words. No pieces are
    added or removed, and only one row per used piece is collected to the driver.
    """
    fitted = vocabulary
    for _ in range(n_iterations):
        fitted = vocabulary.reweighted(*_compute_expected_counts(fitted, counts))
    return fitted


def score_likelihood(
    docs: DataFrame,
    vocabulary: Vocabulary,
    counts: WordCounts,
    id_column: str = "doc_id",
    text_column: str = "text",
    broadcast_words: int = 100_000,
) -> DataFrame:
    """Return one row per row of `docs`, with its `doc_id` and the following columns.

    - `n_tokens`: the number of tokens.
    - `n_known`: the number of those tokens that occur in the counted corpus.
    - `base_score`: the log10 probability of the tokens under the add-one smoothed counts.
    - `score`: the log10 probability of the text, summed over all segmentations into corpus words
      and pieces. Use `fit_vocabulary` to fit the piece probabilities to the corpus.
    - `score_per_token`: the length-normalised score, for comparing texts of different lengths.

    A null or empty text consists of only the end-of-text token. Texts and words are never
    truncated. IDs may be null or duplicated, other columns are ignored, and empty input gives empty
    output. `broadcast_words` only controls how work is split between the broadcast and the join.
    """
    frequent = _collect_frequent_words(counts, vocabulary, broadcast_words)
    model = share(docs.sparkSession, (vocabulary, frequent, counts.left_over))
    score_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: _score_words(texts, *model.value),
        _PARTIAL_SCORE_SCHEMA,
    )
    text = col(text_column).cast("string")
    join_key = struct(col(id_column).alias("id"), xxhash64(text).alias("text_hash"))
    partial_scores = docs.select(
        join_key.alias("key"), score_udf(text).alias("own")
    ).select("key", "own.*")
    partial_scores = new_scratch_folder(docs.sparkSession, "likelihood").save(
        partial_scores
    )

    # Duplicate rows share a join key, so divide the rare-word sums by the number of copies.
    n_copies = count("*") / first("n_rare")
    word_score = coalesce(
        log10(col("n") - DISCOUNT + F.pow(10.0, "by_pieces")), "by_pieces"
    )
    rare_scores = (
        partial_scores.select("key", size("rare").alias("n_rare"), inline("rare"))
        .join(counts.table, "word", "left")
        .groupBy("key")
        .agg(
            F.round(count("n") / n_copies).cast("long").alias("rare_known"),
            (F.sum(log10(col("n") + 1)) / n_copies).alias("rare_log_counts"),
            (F.sum(word_score) / n_copies).alias("rare_lattice"),
        )
    )
    joined_scores = partial_scores.join(rare_scores, "key", "left").fillna(
        0, rare_scores.columns[1:]
    )
    n_words = col("n_words")
    n_tokens = col("n_words") + 1
    log_counts = (
        col("log_counts") + col("rare_log_counts") + math.log10(counts.n_texts + 1)
    )
    log_total = math.log10(counts.n_tokens + counts.n_distinct_tokens + 1)
    end_token_prob = (counts.n_texts + 1) / (counts.n_tokens + 2)
    lattice_score = (
        col("lattice") + col("rare_lattice") - n_words * math.log10(counts.n_words + 1)
    )
    score = (
        lattice_score
        + n_words * math.log10(1 - end_token_prob)
        + math.log10(end_token_prob)
    )
    return joined_scores.select(
        col("key.id").alias("doc_id"),
        n_tokens.alias("n_tokens"),
        (col("n_known") + col("rare_known") + int(counts.n_texts > 0)).alias("n_known"),
        (log_counts - n_tokens * log_total).alias("base_score"),
        score.alias("score"),
        (score / n_tokens).alias("score_per_token"),
    )


def _compute_expected_counts(
    vocabulary: Vocabulary, counts: WordCounts
) -> tuple[np.ndarray, np.ndarray]:
    model = share(counts.table.sparkSession, vocabulary)

    def run_e_step(batch: pa.RecordBatch) -> Columns:
        nodes, expected_counts = model.value.expected_uses(_decode_words(batch["word"]))
        return {"node": nodes, "uses": expected_counts}

    partial_counts = map_pieces(
        counts.table.select("word"), run_e_step, "node long, uses double", "word"
    )
    totals = partial_counts.groupBy("node").agg(F.sum("uses").alias("uses")).toArrow()
    return totals["node"].to_numpy(), totals["uses"].to_numpy()


def _collect_frequent_words(
    counts: WordCounts, vocabulary: Vocabulary, limit: int
) -> _FrequentWords:
    short_words = counts.table.filter(length("word") <= MAX_BROADCAST_WORD_BYTES)
    top_words = short_words.orderBy(desc("n"), "word").limit(limit).toArrow()
    words = top_words["word"].combine_chunks().cast(pa.large_binary())
    n = top_words["n"].to_numpy()
    subword_scores = _score_by_pieces(words, vocabulary, counts.left_over)
    return _FrequentWords(
        words, np.log10(n + 1), np.log10(n - DISCOUNT + 10**subword_scores)
    )


def _score_words(
    texts: list[bytes],
    vocabulary: Vocabulary,
    frequent: _FrequentWords,
    backoff_mass: float,
) -> Columns:
    """Return each text's frequent-word score totals and its rare words with subword scores."""
    words = Words.split(texts)
    encoded = words.spelled().dictionary_encode()
    distinct_words = encoded.dictionary
    word_ids = RaggedArray(encoded.indices.to_numpy(), words.bounds)
    rank = pc.index_in(distinct_words, frequent.words).fill_null(-1).to_numpy()
    lattice_scores = np.append(frequent.lattice, 0)[rank]
    log_counts = np.append(frequent.log_counts, 0)[rank]
    lattice_scores[rank < 0] = _score_by_pieces(
        distinct_words.filter(rank < 0), vocabulary, backoff_mass
    )
    rare_ids = word_ids.keep(rank[word_ids.values] < 0)
    rare_words = pa.StructArray.from_arrays(
        [distinct_words.take(rare_ids.values), lattice_scores[rare_ids.values]],
        ["word", "by_pieces"],
    )
    return {
        "n_words": word_ids.sizes,
        "n_known": word_ids.sizes - rare_ids.sizes,
        "log_counts": RaggedArray(
            log_counts[word_ids.values], word_ids.bounds
        ).reduce(),
        "lattice": RaggedArray(
            np.where(rank < 0, 0, lattice_scores)[word_ids.values], word_ids.bounds
        ).reduce(),
        "rare": pa.ListArray.from_arrays(rare_ids.bounds, rare_words),
    }


def _score_by_pieces(
    words: pa.Array, vocabulary: Vocabulary, backoff_mass: float
) -> np.ndarray:
    """Return the log10 of each word's share of the backoff mass, summed over its subword paths."""
    return vocabulary.log10_probabilities(_decode_words(words)) + math.log10(
        backoff_mass
    )


def _decode_words(words: pa.Array) -> list[str]:
    return [word.decode(errors="replace") for word in as_bytes(words)]
