"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily split into the longest phrases found in a language's reference text, matched
byte by byte with a suffix automaton. Encoding a phrase takes a pointer into the reference plus a
length byte, so the phrase count gives a cross-entropy estimate that is comparable across
references of different sizes. The language with the lowest cross-entropy is predicted.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    regexp_extract_all,
    when,
    xxhash64,
)

from tailrace.llm.arrays import RaggedArray, sizes_to_bounds
from tailrace.llm.frames import sample_per_class, with_struct_fields
from tailrace.llm.tasks import Columns, as_bytes, map_groups, share, make_text_udf
from tailrace.llm.words import fold_text, make_separator_table
from tailrace.sources.folders import new_scratch_folder

UNDETERMINED = "und"
PASSAGE_CHARACTERS = 256
LANE_BYTES = 512

_LETTER = r"\p{L}"
_NOT_LETTERS = make_separator_table(
    "".join(char for char in map(chr, range(128)) if not char.isalpha())
)
_PADDING, _FOREIGN = 0, 1


@dataclass(frozen=True)
class SuffixAutomaton:
    """Automaton that accepts the substrings of a reference text of `size` bytes.

    `moves` has one (state, byte, next state) row per transition. State 0 is the initial state.
    """

    moves: np.ndarray
    size: int

    @classmethod
    def of(cls, reference: bytes) -> SuffixAutomaton:
        """Build the automaton in linear time using the online algorithm of Blumer et al."""
        transitions: list[dict[int, int]] = [{}]
        suffix_links, depths, last = [-1], [0], 0

        def add_state(outgoing: dict[int, int], suffix_link: int, depth: int) -> int:
            transitions.append(outgoing)
            suffix_links.append(suffix_link)
            depths.append(depth)
            return len(transitions) - 1

        for byte in reference:
            state, last = last, add_state({}, 0, depths[last] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_links[state]
            if state < 0:
                continue
            suffix_links[last] = target = transitions[state][byte]
            if depths[target] > depths[state] + 1:
                clone = add_state(
                    dict(transitions[target]), suffix_links[target], depths[state] + 1
                )
                suffix_links[last] = suffix_links[target] = clone
                while state >= 0 and transitions[state].get(byte) == target:
                    transitions[state][byte] = clone
                    state = suffix_links[state]
        rows = [
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ]
        return cls(np.array(rows, np.int32).reshape(-1, 3), len(reference))

    def count_phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Count phrases per column of a byte matrix in one vectorised pass. Zeros are padding."""
        symbols, table, dead_state = self._parser()
        state = np.full(lanes.shape[1], dead_state, np.int32)
        phrase_counts = np.zeros(lanes.shape[1], np.int32)
        encoded = np.frombuffer(lanes.tobytes().translate(symbols), np.uint8)
        for step_symbols in encoded.reshape(lanes.shape):
            entry = table.take(state + step_symbols)
            phrase_counts += entry & 1
            state = entry >> 1
        return phrase_counts

    def _parser(self) -> tuple[bytes, np.ndarray, int]:
        """Build a dense transition table in which a missing transition starts a new phrase.

        Each entry packs the next state's row offset with a new-phrase flag in the lowest bit.
        Returns the byte-to-column mapping, the table and the offset of a state with no transitions.
        """
        states, input_bytes, targets = self.moves.T
        alphabet = np.flatnonzero(np.bincount(input_bytes))
        symbols = np.full(256, _FOREIGN, np.uint8)
        symbols[0] = _PADDING
        symbols[alphabet] = 2 + np.arange(len(alphabet))
        width = 2 + len(alphabet)
        dead_state = int(targets.max(initial=0)) + 1
        restart_row = np.full(width, dead_state * width << 1 | 1, np.int32)
        restart_row[symbols[input_bytes[states == 0]]] = (
            targets[states == 0] * width << 1 | 1
        )
        restart_row[_PADDING] ^= 1
        table = np.tile(restart_row, dead_state + 1)
        table[states * width + symbols[input_bytes]] = targets * width << 1
        return symbols.tobytes(), table, dead_state * width


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one suffix automaton per language, sorted by language name."""

    automata: dict[str, SuffixAutomaton]

    def predict(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace the following prediction columns, without a shuffle.

        - `lang_pred`: the language with the lowest cross-entropy, with ties broken by name.
        - `score`: its per-byte likelihood, normalised across all languages, from 0 to 1.
        - `phrase_bytes`: its mean phrase length, close to 1 for an unknown script.

        Texts that are null or have no letters get `und` and zeros, as do all texts if the model is
        empty. Texts are parsed in full, in lanes of `LANE_BYTES` bytes that each start a new
        phrase. Identical texts get identical results.
        """
        return with_struct_fields(docs, self._verdict(docs, text_column))

    def keep_recognised(
        self, docs: DataFrame, text_column: str = "text", min_phrase_bytes: float = 2.0
    ) -> DataFrame:
        """Filter to rows whose text resembles a trained language, leaving them unchanged.

        Drops texts with no letters and texts whose mean phrase length in the predicted language is
        below `min_phrase_bytes`, such as unknown scripts and random characters. If the model is
        empty, every text containing a letter is kept.
        """
        if not self.automata:
            return docs.filter(col(text_column).rlike(_LETTER))
        phrase_bytes = self._verdict(docs, text_column)["phrase_bytes"]
        return docs.filter(phrase_bytes >= max(min_phrase_bytes, 1.0))

    def _verdict(self, docs: DataFrame, text_column: str) -> Column:
        broadcast_model = share(docs.sparkSession, self)
        identify_udf = make_text_udf(
            docs.sparkSession,
            lambda texts: broadcast_model.value._identify(texts),
            "lang_pred string, score double, phrase_bytes double",
        )
        text = col(text_column).cast("string")
        return identify_udf(when(text.rlike(_LETTER), text))

    def _identify(self, texts: list[bytes]) -> Columns:
        normalised = [
            _normalise_letters(text) if text and self.automata else b""
            for text in texts
        ]
        automata = self.automata or {UNDETERMINED: SuffixAutomaton.of(b" ")}
        sizes = np.array([len(text) for text in normalised])
        padded = b"".join(text + bytes(-len(text) % LANE_BYTES) for text in normalised)
        lanes = np.frombuffer(padded, np.uint8).reshape(-1, LANE_BYTES).T.copy()
        bounds = sizes_to_bounds(-(-sizes // LANE_BYTES))
        phrase_counts = np.array(
            [
                RaggedArray(automaton.count_phrases(lanes), bounds).reduce()
                for automaton in automata.values()
            ]
        )
        phrase_bits = np.array(
            [[math.log2(automaton.size) + 8] for automaton in automata.values()]
        )
        entropy = phrase_counts * phrase_bits / sizes.clip(1)
        best = entropy.argmin(axis=0)
        return {
            "lang_pred": np.where(
                sizes > 0, np.array(list(automata), object)[best], UNDETERMINED
            ),
            "score": (sizes > 0) / np.exp2(entropy.min(axis=0) - entropy).sum(axis=0),
            "phrase_bytes": sizes / phrase_counts[best, np.arange(len(best))].clip(1),
        }


def fit_languages(
    labelled_docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    passages: int = 256,
    max_languages: int = 200,
) -> LanguageModel:
    """Fit a language classifier on a bounded sample of each language's texts.

    Rows with a null language or no letters are ignored, and texts are deduplicated. Sampling
    depends only on text content, not on row order or partitioning.

    Args:
        passages: Number of passages of `PASSAGE_CHARACTERS` characters in each language's
            reference text, sampled from anywhere in up to the same number of texts.
        max_languages: Maximum number of languages; exceeding it raises `ValueError`. Together with
            `passages`, this bounds the size of the broadcast model.
    """
    texts = labelled_docs.select(
        col(language_column).cast("string").alias("lang"),
        col(text_column).cast("string").alias("text"),
    ).filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    texts = texts.withColumn("draw", xxhash64("text"))
    with new_scratch_folder(labelled_docs.sparkSession, "languages").draft() as scratch:
        text_hashes = (scratch / "draws").save(texts.select("lang", "draw").distinct())
        if text_hashes.select("lang").distinct().count() > max_languages:
            raise ValueError(f"{language_column} has more than {max_languages} values")
        sampled_hashes = broadcast(
            sample_per_class(text_hashes, "lang", "draw", passages)
        )
        passage_array = regexp_extract_all(
            "text", lit(f"(?s).{{1,{PASSAGE_CHARACTERS}}}"), 0
        )
        candidates = texts.join(sampled_hashes, ["lang", "draw"]).select(
            "lang", explode(passage_array).alias("text")
        )
        candidates = (scratch / "pool").save(
            candidates.distinct().withColumn("draw", xxhash64("lang", "text"))
        )
        sample = sample_per_class(candidates, "lang", "draw", passages)
        automata = map_groups(
            sample.groupBy("lang"),
            _build_automaton,
            "lang string, moves binary, size long",
        )
        rows = sorted(automata.collect())
    return LanguageModel(
        {
            lang: SuffixAutomaton(
                np.frombuffer(transitions, np.int32).reshape(-1, 3), size
            )
            for lang, transitions, size in rows
        }
    )


def _build_automaton(sample: pa.Table) -> Columns:
    automaton = SuffixAutomaton.of(
        _normalise_letters(b" ".join(sorted(as_bytes(sample["text"]))))
    )
    return {
        "lang": [sample["lang"][0].as_py()],
        "moves": [automaton.moves.tobytes()],
        "size": [automaton.size],
    }


def _normalise_letters(text: bytes) -> bytes:
    """Return the text's case-folded letter sequences, separated and surrounded by single spaces."""
    return b" ".join([b"", *fold_text(text).translate(_NOT_LETTERS).split(), b""])
