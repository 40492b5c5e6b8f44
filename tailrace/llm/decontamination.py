"""Detects benchmark contamination in documents using SimHash over item-sized sliding windows.

A window starts at every word and spans as many word shingles as a benchmark item; a shorter text
is a single window. Its 64-bit SimHash (Charikar, 2002) is looked up among the items of that size by
multi-index hashing (Norouzi et al., 2012), which finds every fingerprint within the Hamming radius.
Candidates are then verified by exact weighted Jaccard similarity.

Shingles are weighted by inverse document frequency (IDF) over the items, which downweights shared
template text. Windows with too little benchmark shingle weight to reach the threshold are pruned
before fingerprinting, which saves most of the work without affecting the results.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tailrace.llm.arrays import (
    SortedKeyIndex,
    RaggedArray,
    sizes_to_bounds,
    changes,
    ranges_to_mask,
    ragged_arange,
    find_runs,
)
from tailrace.llm.frames import get_unused_column_name, with_struct_fields
from tailrace.llm.tasks import Columns, as_bytes, share, make_text_udf
from tailrace.llm.words import Words, distinct, hash_shingles
from tailrace.sources.folders import new_scratch_folder

BLOCKS = 8
_WINDOWS_PER_CHUNK = 4096
_PAIRS_AT_ONCE = 1 << 18
_EPSILON = 1e-9


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching windows to benchmark items. Case and punctuation are always ignored.

    Attributes:
        shingle_words: Words per shingle. A shorter item is one shingle and must match in full.
        threshold: Minimum weighted Jaccard similarity.
        radius: Maximum Hamming distance between fingerprints. A verbatim copy has distance 0. At
            similarity 0.8 the distance is about 10, and exceeds 19 in 1 of 1,000 cases.
        shard_bytes: Approximate amount of benchmark text per broadcast. A larger benchmark takes
            one pass over the documents per shard.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 19
    shard_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1 or self.radius < 0:
            raise ValueError(f"invalid settings: {self}")


class Hit(NamedTuple):
    """A verified match covering `n_words` words of a text, starting at `first_word`."""

    text: int
    item: int
    first_word: int
    n_words: int
    distance: int
    similarity: float


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    text_column: str = "text",
) -> DataFrame:
    """Add a `leaks` column listing the benchmark items found in each text, sorted by item id.

    `benchmark` has the columns `item_id` and `text`. Each leak is a struct of `item_id` and the
    item's most similar window (the earliest on ties): `first_word` (0-based), `n_words`, Hamming
    `distance` and `similarity`. An existing `leaks` column in `docs` is replaced.

    Texts are never truncated, and a text shorter than an item is compared as is. Texts and items
    that are null or have no words never match. Duplicate documents each get a result, duplicate
    items are reported once, and a null `item_id` is preserved. An empty benchmark gives empty
    lists.
    """
    leaks_df, leaks_column = _with_leaks_column(docs, benchmark, config, text_column)
    return with_struct_fields(leaks_df, struct(col(leaks_column).alias("leaks"))).drop(
        leaks_column
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows in which `find_leaks` finds a match, leaving the rest unchanged."""
    leaks_df, leaks_column = _with_leaks_column(docs, benchmark, config, text_column)
    return leaks_df.filter(F.size(leaks_column) == 0).drop(leaks_column)


class HammingIndex:
    """Finds all fingerprints of a group within a Hamming radius by indexing their 8-bit blocks.

    Each block is probed with every value within its own radius. Exceeding every block's radius
    takes at least `radius + 1` bit flips, so each neighbour is found through at least one block.
    """

    def __init__(self, fingerprints: np.ndarray, groups: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        block_radii = (radius - np.arange(BLOCKS)[:, None]) // BLOCKS
        self._blocks, self._flips = np.nonzero(
            np.bitwise_count(np.arange(256)) <= block_radii
        )
        slots = self._slots(fingerprints, groups[:, None]).ravel()
        sizes = np.bincount(slots, minlength=(groups.max() + 1) * BLOCKS * 256)
        self._entries = RaggedArray(np.argsort(slots) // BLOCKS, sizes_to_bounds(sizes))

    def near(
        self, fingerprints: np.ndarray, group: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield sorted (query index, entry index, distance) tuples for pairs within the radius.

        Fingerprints are processed in batches, so memory does not grow with the total pair count.
        """
        probes = self._slots(fingerprints, group)[:, self._blocks] ^ self._flips
        starts = self._entries.bounds[probes]
        sizes = self._entries.bounds[probes + 1] - starts
        batch_ids = sizes_to_bounds(sizes.sum(axis=1))[:-1] // _PAIRS_AT_ONCE
        for first, last in zip(*find_runs(changes(batch_ids)), strict=True):
            candidates = ragged_arange(
                starts[first : last + 1].ravel(), sizes[first : last + 1].ravel()
            )
            queries = candidates.spread(
                np.arange(first, last + 1).repeat(len(self._flips))
            )
            entries = self._entries.values[candidates.values]
            distances = np.bitwise_count(
                fingerprints[queries] ^ self._fingerprints[entries]
            )
            within_radius = distances <= self._radius
            pairs = (
                column[within_radius].tolist()
                for column in (queries, entries, distances)
            )
            yield from sorted(set(zip(*pairs, strict=True)))

    @staticmethod
    def _slots(fingerprints: np.ndarray, groups: np.ndarray | int) -> np.ndarray:
        blocks = fingerprints.view(np.uint8).reshape(-1, BLOCKS)
        return (groups * BLOCKS + np.arange(BLOCKS)) * 256 + blocks


class ItemIndex:
    """An index of weighted shingles and fingerprints for items with the same shingle length."""

    def __init__(
        self, ids: list[object], texts: list[bytes], length: int, config: MatchConfig
    ):
        self.ids = ids
        self._length = length
        self._threshold = config.threshold - _EPSILON
        shingles = hash_shingles(Words.folded(texts).hashes(), length)
        vocabulary, doc_freqs = np.unique(distinct(shingles).values, return_counts=True)
        self._known = SortedKeyIndex(vocabulary)
        # Integer IDF weights. The last entry is for out-of-vocabulary shingles.
        self._weights = np.rint(
            4 * np.log2(1 + len(ids) / np.append(doc_freqs, 1))
        ).astype(np.int32)
        self._items = RaggedArray(
            self._known.find(shingles.values).astype(np.int32), shingles.bounds
        )
        self._sizes, groups = np.unique(shingles.sizes, return_inverse=True)
        vote_sums = [
            _compute_simhash_votes(hashes, self._weights[shingle_ids]).sum(axis=0)
            for hashes, shingle_ids in zip(shingles, self._items, strict=True)
        ]
        self._fingerprints = HammingIndex(
            _pack_fingerprints(np.array(vote_sums)), groups, config.radius
        )

    def search(self, words: RaggedArray) -> Iterator[Hit]:
        """Yield the windows within an item's Hamming radius that meet the similarity threshold."""
        shingles = hash_shingles(words, self._length)
        shingle_ids = self._known.find(shingles.values)
        known_positions = np.flatnonzero(shingle_ids >= 0)
        # Out-of-vocabulary shingles have the maximum weight, so a match contains at most this many.
        max_unknown = math.ceil((1 - self._threshold) * self._sizes[-1])
        positions = np.flatnonzero(
            ranges_to_mask(
                known_positions - max_unknown,
                known_positions + max_unknown + 1,
                len(shingle_ids),
            )
        )
        for start in range(0, len(positions), _WINDOWS_PER_CHUNK):
            chunk = positions[start : start + _WINDOWS_PER_CHUNK + self._sizes[-1]]
            yield from self._search_part(shingles, shingle_ids[chunk], chunk)

    def _search_part(
        self, shingles: RaggedArray, shingle_ids: np.ndarray, chunk: np.ndarray
    ) -> Iterator[Hit]:
        text_indices, offsets = shingles.locate(chunk)
        weights = self._weights[shingle_ids]
        cum_votes = np.cumulative_sum(
            _compute_simhash_votes(shingles.values[chunk], weights),
            axis=0,
            include_initial=True,
        )
        cum_weight = sizes_to_bounds(weights)
        cum_known_weight = sizes_to_bounds(weights * (shingle_ids >= 0))
        cum_hashes = np.cumulative_sum(
            shingles.values[chunk], include_initial=True
        ).view(np.int64)
        starts = np.arange(min(len(chunk), _WINDOWS_PER_CHUNK))
        text_sizes = shingles.sizes[text_indices[starts]]
        first, last = find_runs(changes(text_indices, offsets - np.arange(len(chunk))))
        run_ends = np.repeat(last + 1, last - first + 1)[starts]
        for group, size in enumerate(self._sizes.tolist()):
            ends = starts + np.minimum(size, text_sizes)
            first = starts[ends <= run_ends]
            known_weight = cum_known_weight[ends[first]] - cum_known_weight[first]
            first = first[
                known_weight
                >= self._threshold * (cum_weight[ends[first]] - cum_weight[first])
            ]
            # Periodic text has many windows with the same shingles; deduplicate, keeping the first.
            window_hashes = (
                cum_hashes[ends[first]] - cum_hashes[first] + text_indices[first]
            )
            first = np.sort(first[np.unique(window_hashes, return_index=True)[1]])
            fingerprints = _pack_fingerprints(cum_votes[ends[first]] - cum_votes[first])
            for window, item, distance in self._fingerprints.near(fingerprints, group):
                start = first[window]
                similarity = self._similarity(shingle_ids[start : ends[start]], item)
                if similarity >= self._threshold:
                    n_words = int(ends[start] - start) + self._length - 1
                    yield Hit(
                        int(text_indices[start]),
                        item,
                        int(offsets[start]),
                        n_words,
                        distance,
                        similarity,
                    )

    def _similarity(self, window_shingles: np.ndarray, item: int) -> float:
        item_shingles = self._items.values[
            self._items.bounds[item] : self._items.bounds[item + 1]
        ]
        intersection = Counter(window_shingles.tolist()) & Counter(
            item_shingles.tolist()
        )
        shared_weight = self._weights[list(intersection.elements())].sum()
        return float(
            shared_weight
            / (
                self._weights[window_shingles].sum()
                + self._weights[item_shingles].sum()
                - shared_weight
            )
        )


def _with_leaks_column(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig, text_column: str
) -> tuple[DataFrame, str]:
    """Return `docs` with its leaks in a new column, along with that column's name."""
    items_df = benchmark.select("item_id", col("text").cast("string"))
    items_df = items_df.dropna(subset="text").distinct()
    total_bytes = items_df.agg(F.sum(octet_length("text") + 64)).first()[0] or 1
    n_shards = math.ceil(total_bytes / config.shard_bytes)
    leaks_column = get_unused_column_name(docs, "leaks")
    for shard in range(n_shards):
        shard_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
        )
        leaks = _build_leaks_column(shard_df, config, col(text_column).cast("string"))
        if shard:
            # Materialise the previous pass so that a task never holds more than one shard.
            docs = new_scratch_folder(docs.sparkSession, "leaks").save(docs)
            leaks = concat(leaks_column, leaks)
        docs = docs.withColumn(leaks_column, sort_array(leaks))
    return docs, leaks_column


def _build_leaks_column(
    items_df: DataFrame, config: MatchConfig, text: Column
) -> Column:
    table = items_df.toArrow()
    ids = table["item_id"].to_pylist()
    texts = as_bytes(table["text"])
    lengths = np.diff(Words.folded(texts).bounds).clip(0, config.shingle_words)
    indexes = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        item_indices = np.flatnonzero(lengths == length)
        indexes.append(
            ItemIndex(
                [ids[i] for i in item_indices],
                [texts[i] for i in item_indices],
                length,
                config,
            )
        )
    broadcast_indexes = share(items_df.sparkSession, indexes)

    def search(texts: list[bytes]) -> Columns:
        words = Words.folded(texts).hashes()
        leaks: list[list[tuple]] = [[] for _ in texts]
        for index in broadcast_indexes.value:
            best_hits: dict[tuple[int, int], Hit] = {}
            for hit in index.search(words):
                if hit.similarity > best_hits.setdefault(hit[:2], hit).similarity:
                    best_hits[hit[:2]] = hit
            for hit in best_hits.values():
                leaks[hit.text].append((index.ids[hit.item], *hit[2:]))
        return {"leaks": leaks}

    id_type = items_df.schema["item_id"].dataType.simpleString()
    fields = f"item_id {id_type}, first_word long, n_words long, distance int, similarity double"
    search_udf = make_text_udf(
        items_df.sparkSession, search, f"leaks array<struct<{fields}>>"
    )
    return search_udf(text)["leaks"]


def _compute_simhash_votes(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each shingle's votes: +weight for set bits and -weight for unset bits."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).view(np.int8)
    return (2 * bits - 1) * weights[:, None]


def _pack_fingerprints(vote_sums: np.ndarray) -> np.ndarray:
    return np.packbits(vote_sums > 0, axis=1).view(np.uint64).ravel()
