"""Removes passages that are exact or near duplicates of text in an earlier document.

1. Seeds are the minimizers of a document's word shingles. Each is joined to its first occurrence
   in the corpus, so the number of matches is linear, not quadratic, in a passage's occurrences.
2. The matches between a document and each source are chained (`chaining.chains`).
3. Only the words around a chain are fetched from both documents and aligned.

If a passage is assembled from fragments of older text, its seeds all point to those fragments. So
where shared seeds are dense but no passage was found, a second pass repeats these steps with every
shingle of `min_words` as a seed. Afterwards, no such shingle remains intact in two documents.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tailrace.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    changes,
    ranges_to_mask,
    find_runs,
)
from tailrace.llm.chaining import Aligner, Match, chains, drop_redundant_matches
from tailrace.llm.frames import (
    select_texts_by_id,
    get_unused_column_name,
    with_struct_fields,
)
from tailrace.llm.postings import Postings, SharedPostings, summarise_shared
from tailrace.llm.tasks import Columns, as_bytes, map_pieces, make_text_udf
from tailrace.llm.words import Words, hash_shingles
from tailrace.plans.skew import find_groups, bloom_prefilter, sparse_join, salted_join
from tailrace.sources.folders import new_scratch_folder

_WORD_HASH_DTYPE = np.dtype("<u4")
_BYTES_PER_WORD = 6
_SPANS_SCHEMA = "array<struct<first_word long, end_word long>>"
_CHAIN_SCHEMA = "source long, xs array<int>, ys array<int>, x_end int, y_end int"
_PASSAGE_COLUMNS = [
    "first_word",
    "end_word",
    "source_id",
    "source_first_word",
    "source_end_word",
    "edits",
]


@dataclass(frozen=True)
class PassageConfig:
    """Passage detection settings. Words are split on ASCII whitespace and A-Z is lowercased.

    Attributes:
        min_words: Minimum passage length, measured in the document that repeats it.
        min_identity: Minimum value of matches / (matches + edits).
        max_gap: Maximum number of consecutive differing words within a passage.
        seed_words: Seed length in words.
        window: Minimizer window size in shingles. Any common run of
            `seed_words + window - 1` words is guaranteed to contain a seed.
        min_chain_words: Minimum number of words a chain's seeds must span for it to be aligned.
        gap_cost: Penalty per word between a chain's matches; each matched word scores 1.
    """

    min_words: int = 50
    min_identity: float = 0.8
    max_gap: int = 10
    seed_words: int = 5
    window: int = 8
    min_chain_words: int = 20
    gap_cost: float = 0.1

    def __post_init__(self) -> None:
        sizes_valid = (
            0 < self.seed_words < self.seed_words + self.window <= self.min_words + 1
        )
        if (
            not sizes_valid
            or not 0 < self.min_identity <= 1
            or self.min_chain_words > self.min_words
        ):
            raise ValueError(f"invalid settings: {self}")


def find_repeated_passages(
    docs: DataFrame,
    repeats: PassageConfig = PassageConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per passage that a document shares with a source document with a lower id.

    The columns are `doc_id`, `text_hash` (of the text searched), the half-open word range
    `first_word` to `end_word`, `source_id`, `source_first_word`, `source_end_word` and `edits`.
    A document's passages may overlap. Text repeated only within one document is not reported.

    Ids must be integers. Rows with a null id are skipped, and rows with the same id are
    deduplicated by keeping the maximum text. Null and short texts have no passages, long texts are
    never truncated, other columns are ignored, and empty input gives an empty result.
    """
    texts = select_texts_by_id(docs, id_column, text_column)
    n_words = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_WORD
    folder = new_scratch_folder(docs.sparkSession, "passages")
    with folder.draft() as scratch:
        n_seeds = 2 * n_words // (repeats.window + 1)
        minimizer_chains = _chain_shared_seeds(
            texts, _get_minimizer_seeds, repeats.seed_words, n_seeds, repeats
        )
        minimizer_chains = (scratch / "seeded").save(minimizer_chains)
        candidate_ids = minimizer_chains.select(
            explode(array_append("chains.source", col("id"))).alias("id")
        )
        word_hashes = (scratch / "words").save(
            _hash_words(bloom_prefilter(texts, candidate_ids, ["id"]))
        )
        passages = (folder / "seeded").save(
            _align_chains(minimizer_chains, word_hashes, repeats)
        )

        unresolved_docs = (scratch / "unsettled").save(
            _get_unresolved_docs(minimizer_chains, passages)
        )
        n_seeds = unresolved_docs.select(inline("dense")).agg(
            expr("sum(end_word - first_word)")
        )
        unresolved_hashes = (scratch / "rest").save(
            bloom_prefilter(word_hashes, unresolved_docs, ["id"]).join(
                unresolved_docs, "id"
            )
        )
        exhaustive_chains = _chain_shared_seeds(
            unresolved_hashes,
            _get_exhaustive_seeds,
            repeats.min_words,
            n_seeds.first()[0] or 0,
            repeats,
        )
        exhaustive_chains = (scratch / "pieced").save(exhaustive_chains)
        return passages.union(
            (folder / "pieced").save(
                _align_chains(exhaustive_chains, word_hashes, repeats)
            )
        ).distinct()


def remove_passages(
    docs: DataFrame,
    passages: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return every row of `docs` with its `passages` removed from the text.

    The remaining text is preserved byte for byte, and nulls stay null. A passage is removed from
    all rows matching the id and text it was found in. These columns are added, replacing any with
    the same name:

    - `n_removed`: the number of words removed.
    - `passages`: the removed passages, in order.
    - `has_repeat`: whether the document repeats a passage or is the source of one.
    """
    join_key, hash_column, passages_column = (
        get_unused_column_name(docs, prefix) for prefix in ("key", "hash", "passages")
    )
    passage = struct(*_PASSAGE_COLUMNS).alias("passage")
    doc_refs = passages.select(
        col("doc_id").alias(join_key), "text_hash", passage
    ).unionByName(
        passages.select(col("source_id").alias(join_key)), allowMissingColumns=True
    )
    passages_by_doc = doc_refs.groupBy(join_key).agg(
        F.max("text_hash").alias(hash_column),
        sort_array(collect_list("passage")).alias(passages_column),
    )
    joined = sparse_join(
        docs.withColumn(join_key, col(id_column).cast("long")),
        passages_by_doc,
        [join_key],
    )
    text = col(text_column).cast("string")
    matched_passages = when(col(hash_column) == xxhash64(text), col(passages_column))
    remove_udf = make_text_udf(
        docs.sparkSession, _remove_passage_words, "rest binary, n_removed long"
    )
    cleaned = remove_udf(when(matched_passages.isNotNull(), text), matched_passages)
    result = struct(
        when(matched_passages.isNull(), text)
        .otherwise(cleaned["rest"].cast("string"))
        .alias(text_column),
        cleaned["n_removed"].alias("n_removed"),
        coalesce(matched_passages, array()).alias("passages"),
        col(passages_column).isNotNull().alias("has_repeat"),
    )
    return with_struct_fields(joined, result).drop(
        join_key, hash_column, passages_column
    )


def find_minimizers(hashes: RaggedArray, window: int) -> np.ndarray:
    """Return the positions of the minima of every `window` consecutive values within a row."""
    values = hashes.values
    n_windows = max(len(hashes.values) - window + 1, 0)
    window_min = values[:n_windows].copy()
    for offset in range(1, window):
        np.minimum(window_min, values[offset : offset + n_windows], out=window_min)
    rows = hashes.spread(np.arange(len(hashes.sizes)))
    in_one_row = rows[:n_windows] == rows[window - 1 :]
    is_minimizer = np.zeros(len(values), bool)
    for offset in range(window):
        is_minimizer[offset : offset + n_windows] |= in_one_row & (
            values[offset : offset + n_windows] == window_min
        )
    return np.flatnonzero(is_minimizer)


def _get_minimizer_seeds(
    piece: pa.RecordBatch, repeats: PassageConfig
) -> tuple[RaggedArray, np.ndarray]:
    hashes = hash_shingles(
        Words.split(as_bytes(piece["text"])).hashes(), repeats.seed_words
    )
    return hashes, find_minimizers(hashes, repeats.window)


def _get_exhaustive_seeds(
    piece: pa.RecordBatch, repeats: PassageConfig
) -> tuple[RaggedArray, np.ndarray]:
    """Select every `min_words` shingle in a dense span that does not overlap a known passage."""
    packed = as_bytes(piece["text"])
    bounds = sizes_to_bounds(
        [len(words) // _WORD_HASH_DTYPE.itemsize for words in packed]
    )
    hashes = hash_shingles(
        RaggedArray(np.frombuffer(b"".join(packed), _WORD_HASH_DTYPE), bounds),
        repeats.min_words,
    )

    def mask_shingle_starts(
        spans: pa.Array, start_shift: int, end_shift: int
    ) -> np.ndarray:
        rows = spans.value_parent_indices().to_numpy()
        flat_spans = spans.flatten()
        first = (flat_spans.field("first_word").to_numpy() - start_shift).clip(
            0, hashes.sizes[rows]
        )
        end = (flat_spans.field("end_word").to_numpy() - end_shift).clip(
            0, hashes.sizes[rows]
        )
        return ranges_to_mask(
            hashes.bounds[rows] + first, hashes.bounds[rows] + end, len(hashes.values)
        )

    last_word_offset = repeats.min_words - 1
    is_seed = mask_shingle_starts(
        piece["dense"], 0, last_word_offset
    ) & ~mask_shingle_starts(piece["cut"], last_word_offset, 0)
    return hashes, np.flatnonzero(is_seed)


def _chain_shared_seeds(
    texts: DataFrame,
    get_seeds: Callable[
        [pa.RecordBatch, PassageConfig], tuple[RaggedArray, np.ndarray]
    ],
    seed_words: int,
    n_seeds: int,
    repeats: PassageConfig,
) -> DataFrame:
    """Return each document's `chains` to its sources and its `dense` spans of shared seeds."""

    def build_postings(piece: pa.RecordBatch) -> Postings:
        hashes, positions = get_seeds(piece, repeats)
        rows, word_offsets = hashes.locate(positions)
        return Postings(
            hashes.values[positions].view(np.int64),
            piece["id"].to_numpy()[rows],
            word_offsets,
        )

    def summarise(shared: SharedPostings) -> Columns:
        chains_by_doc = _build_chains(shared, seed_words, repeats)
        spans_by_doc = _find_dense_spans(shared, seed_words, repeats)
        doc_ids = sorted(chains_by_doc.keys() | spans_by_doc.keys())
        return {
            "id": doc_ids,
            "chains": [chains_by_doc.get(doc_id, []) for doc_id in doc_ids],
            "dense": [spans_by_doc.get(doc_id, []) for doc_id in doc_ids],
        }

    schema = f"id long, chains array<struct<{_CHAIN_SCHEMA}>>, dense {_SPANS_SCHEMA}"
    return summarise_shared(texts, build_postings, summarise, schema, n_seeds)


def _build_chains(
    shared: SharedPostings, seed_words: int, repeats: PassageConfig
) -> dict[int, list[tuple]]:
    """Merge neighbouring seeds on the same diagonal into matches, then chain them per source."""
    doc_ids, x, source_ids, y = (
        column[shared.holder != shared.first_holder] for column in shared
    )
    order = np.lexsort((x, y - x, source_ids, doc_ids))
    doc_ids = doc_ids[order]
    x = x[order]
    source_ids = source_ids[order]
    y = y[order]
    first, last = find_runs(
        changes(doc_ids, source_ids, y - x) | (np.diff(x, prepend=0) > repeats.window)
    )
    lengths = x[last] - x[first] + seed_words
    doc_ids = doc_ids[first]
    x = x[first]
    source_ids = source_ids[first]
    y = y[first]

    first, last = find_runs(changes(doc_ids, source_ids))
    span_lengths = np.maximum.reduceat(x + lengths, first) - np.minimum.reduceat(
        x, first
    )
    matches = np.column_stack([x, y, lengths])
    chains_by_doc: dict[int, list[tuple]] = {}
    for start, end in np.column_stack([first, last + 1])[
        span_lengths >= repeats.min_chain_words
    ].tolist():
        pair_matches = drop_redundant_matches(
            [Match(*row) for row in matches[start:end].tolist()]
        )
        for chain in chains(pair_matches, repeats.gap_cost):
            if chain[-1].x_end - chain[0].x >= repeats.min_chain_words:
                xs, ys, _ = zip(*chain, strict=True)
                chain_record = (
                    int(source_ids[start]),
                    xs,
                    ys,
                    chain[-1].x_end,
                    chain[-1].y_end,
                )
                chains_by_doc.setdefault(int(doc_ids[start]), []).append(chain_record)
    return chains_by_doc


def _find_dense_spans(
    shared: SharedPostings, seed_words: int, repeats: PassageConfig
) -> dict[int, list[tuple]]:
    """Find spans with a shared seed in every window, which may contain an exact duplicate."""
    order = np.lexsort((shared.place, shared.holder))
    doc_ids = shared.holder[order]
    positions = shared.place[order]
    first, last = find_runs(
        changes(doc_ids) | (np.diff(positions, prepend=0) > repeats.window)
    )
    start = positions[first] - repeats.window + 1
    end = positions[last] + repeats.window - 1 + seed_words
    spans_by_doc: dict[int, list[tuple]] = {}
    for doc_id, *span in np.column_stack([doc_ids[first], start, end])[
        end - start >= repeats.min_words
    ]:
        spans_by_doc.setdefault(int(doc_id), []).append(tuple(span))
    return spans_by_doc


def _hash_words(texts: DataFrame) -> DataFrame:
    """Encode each `text` as one fixed-width hash per word, so SQL can slice any word range."""

    def hash_batch(piece: pa.RecordBatch) -> Columns:
        word_hashes = Words.split(as_bytes(piece["text"])).hashes()
        packed = [
            doc_hashes.astype(_WORD_HASH_DTYPE).tobytes() for doc_hashes in word_hashes
        ]
        return {"id": piece["id"], "text_hash": piece["text_hash"], "text": packed}

    texts = texts.withColumn("text_hash", xxhash64("text"))
    return map_pieces(texts, hash_batch, "id long, text_hash long, text binary")


def _align_chains(
    doc_chains: DataFrame, word_hashes: DataFrame, repeats: PassageConfig
) -> DataFrame:
    """Fetch each chain's words, plus a margin, from both documents and align them."""
    margin = repeats.min_words + repeats.max_gap
    exploded_chains = doc_chains.select("id", inline("chains")).withColumns(
        {side: greatest(col(f"{side}s")[0] - margin, lit(0)) for side in ("x", "y")}
    )

    def slice_words(side: str) -> Column:
        length = col(f"{side}_end") + margin - col(side)
        return substring(
            "text",
            col(side) * _WORD_HASH_DTYPE.itemsize + 1,
            length * _WORD_HASH_DTYPE.itemsize,
        )

    chains_with_words = exploded_chains.join(
        bloom_prefilter(word_hashes, exploded_chains, ["id"]), "id"
    ).withColumn("words", slice_words("x"))
    sources = bloom_prefilter(
        word_hashes.selectExpr("id AS source", "text"), exploded_chains, ["source"]
    )
    joined = salted_join(
        chains_with_words.drop("text"),
        sources,
        find_groups(exploded_chains, ["source"]),
    )
    aligner = Aligner(repeats.min_identity, repeats.max_gap)
    columns = ["doc_id", "text_hash", *_PASSAGE_COLUMNS]

    def align_batch(piece: pa.RecordBatch) -> Columns:
        rows = []
        for chain in piece.to_pylist():
            x, y = chain["x"], chain["y"]
            sequences = (
                np.frombuffer(chain[side], _WORD_HASH_DTYPE).tolist()
                for side in ("words", "text")
            )
            anchors = [
                (i - x, j - y) for i, j in zip(chain["xs"], chain["ys"], strict=True)
            ]
            for alignment in aligner.align(*sequences, anchors):
                if alignment.x_end - alignment.x >= repeats.min_words:
                    doc_fields = (
                        chain["id"],
                        chain["text_hash"],
                        x + alignment.x,
                        x + alignment.x_end,
                    )
                    rows.append(
                        (
                            *doc_fields,
                            chain["source"],
                            y + alignment.y,
                            y + alignment.y_end,
                            alignment.edits,
                        )
                    )
        return {name: [row[i] for row in rows] for i, name in enumerate(columns)}

    schema = ", ".join(f"{name} long" for name in columns)
    return map_pieces(joined.withColumn("text", slice_words("y")), align_batch, schema)


def _get_unresolved_docs(doc_chains: DataFrame, passages: DataFrame) -> DataFrame:
    """Return the documents with `dense` spans, with the spans of their known passages in `cut`."""
    passage_spans = passages.groupBy(col("doc_id").alias("id")).agg(
        collect_list(struct("first_word", "end_word")).alias("cut")
    )
    return (
        doc_chains.filter(size("dense") > 0)
        .select("id", "dense")
        .join(passage_spans, "id", "left")
    )


def _remove_passage_words(texts: list[bytes], passages: pa.Array) -> Columns:
    """Remove each word in the passages, along with its trailing whitespace."""
    words = Words.split(texts)
    flat_passages = passages.flatten()
    offsets = words.bounds[passages.value_parent_indices().to_numpy()]
    first, end = (
        offsets + flat_passages.field(name).to_numpy()
        for name in ("first_word", "end_word")
    )
    is_removed = ranges_to_mask(first, end, len(words.starts))
    n_removed = RaggedArray(is_removed.astype(np.int64), words.bounds).reduce()
    cleaned_texts = list(texts)
    for row in np.flatnonzero(n_removed).tolist():
        word_slice = slice(*words.bounds[row : row + 2])
        starts = np.append(
            words.starts[word_slice] - words.origins[row], len(texts[row])
        )
        boundaries = starts[
            np.flatnonzero(np.diff(is_removed[word_slice], prepend=False, append=False))
        ]
        retained_ranges = np.concatenate([[0], boundaries, [len(texts[row])]]).reshape(
            -1, 2
        )
        cleaned = b"".join(
            texts[row][start:stop] for start, stop in retained_ranges.tolist()
        )
        cleaned_texts[row] = cleaned.rstrip() if is_removed[word_slice][-1] else cleaned
    return {"rest": cleaned_texts, "n_removed": n_removed}
