"""Vectorised word tokenisation and shingle hashing for batches of UTF-8 texts."""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tailrace.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    sizes_to_bounds,
    changes,
    ragged_arange,
    mix64,
)

SPACE = ord(" ")
# Punctuation and spaces of the Latin-1, General Punctuation and CJK blocks.
_WIDE_PUNCTUATION = re.compile(
    r"[\u0080-\u00bf\u2000-\u206f\u3000-\u3004\u3008-\u3020\ufeff]"
)


def make_separator_table(separators: str) -> bytes:
    """Build a translation table that maps the ASCII `separators` to spaces and lower-cases A-Z."""
    old = separators + string.ascii_uppercase
    new = " " * len(separators) + string.ascii_lowercase
    return bytes.maketrans(old.encode(), new.encode())


WHITE_SPACE = make_separator_table(string.whitespace)
NOT_ALPHANUMERIC = make_separator_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum())
)


def fold_text(text: bytes) -> bytes:
    """Case-fold non-ASCII text and replace its non-ASCII punctuation with spaces.

    ASCII is handled by the translation tables.
    """
    if text.isascii():
        return text
    return _WIDE_PUNCTUATION.sub(" ", text.decode(errors="replace").casefold()).encode()


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts, with each word stored as a byte range of `data`.

    Text i begins at byte `origins[i]` and has the words from `bounds[i]` up to `bounds[i + 1]`.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: list[bytes], table: bytes = WHITE_SPACE) -> Words:
        """Tokenise on the separators in `table` (ASCII whitespace by default), lower-casing A-Z."""
        # Pad with trailing spaces so that the last word can be read in full 8-byte chunks.
        data = b" ".join([b"", *texts, b" " * 8]).translate(table)
        in_word = np.frombuffer(data, np.uint8) != SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts, ends = edges[0::2] + 1, edges[1::2] + 1
        text_offsets = sizes_to_bounds([len(text) + 1 for text in texts]) + 1
        return cls(
            data, starts, ends, text_offsets, np.searchsorted(starts, text_offsets)
        )

    @classmethod
    def folded(cls, texts: list[bytes]) -> Words:
        """Tokenise with case folding, treating punctuation as a separator."""
        return cls.split([fold_text(text) for text in texts], NOT_ALPHANUMERIC)

    def hashes(self, stem_bytes: int | None = None) -> RaggedArray:
        """Return a 64-bit hash of each word, or of its first `stem_bytes`, one row per text."""
        chunks = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))

        def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            excess_bits = (8 - np.minimum(remaining, 8)).view(np.uint64) << np.uint64(3)
            return mix64(
                (chunks[offsets] << excess_bits)
                + remaining.view(np.uint64) * GOLDEN_RATIO_64
            )

        lengths = (self.ends - self.starts).clip(0, stem_bytes)
        word_hashes = hash_chunks(self.starts, lengths)
        long_indices = np.flatnonzero(lengths > 8)
        tail_chunks = ragged_arange(
            np.ones_like(long_indices), (lengths[long_indices] - 1) // 8
        )
        word_indices = tail_chunks.spread(long_indices)
        chunk_offsets = 8 * tail_chunks.values
        tail_hashes = hash_chunks(
            self.starts[word_indices] + chunk_offsets,
            lengths[word_indices] - chunk_offsets,
        )
        word_hashes[long_indices] += RaggedArray(
            tail_hashes, tail_chunks.bounds
        ).reduce()
        return RaggedArray(mix64(word_hashes), self.bounds)

    def spelled(self) -> pa.LargeBinaryArray:
        """Return the bytes of each word as an Arrow array."""
        offsets = pa.py_buffer(sizes_to_bounds(self.ends - self.starts))
        values = pa.py_buffer(self.data.translate(None, b" "))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), [None, offsets, values]
        )


def hash_shingles(words: RaggedArray, length: int) -> RaggedArray:
    """Hash every shingle of `length` consecutive words, in text order.

    A shorter text yields a single shingle of all its words; a text with no words yields none.
    """
    counts = words.sizes
    starts = words.bounds[:-1] + (length - 1) * np.arange(len(counts))
    padded = np.zeros(len(words.values) + (length - 1) * (len(counts) + 1), np.uint64)
    padded[ragged_arange(starts, counts).values] = words.values
    rolling_hashes = np.zeros(len(padded) - length + 1, np.uint64)
    for step in range(length):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[step : step + len(rolling_hashes)]
    shingle_starts = ragged_arange(starts, np.maximum(counts - length + 1, counts > 0))
    return RaggedArray(
        mix64(rolling_hashes[shingle_starts.values]), shingle_starts.bounds
    )


def distinct(rows: RaggedArray) -> RaggedArray:
    """Sort and deduplicate the values within each row."""
    sorted_rows = RaggedArray(rows.values.copy(), rows.bounds)
    for row in sorted_rows:
        row.sort()
    is_first = changes(sorted_rows.values)
    is_first[rows.bounds[:-1][rows.sizes > 0]] = True
    return sorted_rows.keep(is_first)
