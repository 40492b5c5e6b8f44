"""NumPy building blocks for the work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np


@dataclass(frozen=True)
class RaggedArray:
    """Rows of different lengths in one array: row i is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each row's entry for all of its values."""
        return np.repeat(per_row, self.sizes)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The row, and the place in that row, of some positions in `values`."""
        rows = np.searchsorted(self.bounds, positions, side="right") - 1
        return rows, positions - self.bounds[rows]

    def keep(self, mask: np.ndarray) -> RaggedArray:
        """The same rows with only the marked values."""
        kept = np.flatnonzero(mask)
        return RaggedArray(self.values[kept], np.searchsorted(kept, self.bounds))

    def reduce(self, operation: np.ufunc = np.add) -> np.ndarray:
        """One aggregate per row; 0 for an empty row."""
        filled = self.sizes > 0
        reduced = operation.reduceat(self.values, self.bounds[:-1][filled])
        result = np.zeros(len(filled), reduced.dtype)
        result[filled] = reduced
        return result


class SortedKeyIndex:
    """Finds 64-bit keys in a sorted array of distinct ones. A bitmap turns most misses away."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self._bits = min(len(keys).bit_length() + 6, 24)
        self._taken = np.zeros(1 << self._bits, bool)
        self._taken[self._slots(keys)] = True

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The index of each key, or -1."""
        found = np.full(len(keys), -1)
        likely = np.flatnonzero(self._taken[self._slots(keys)])
        nearest = np.searchsorted(self.keys, keys[likely]).clip(max=len(self.keys) - 1)
        found[likely] = np.where(self.keys[nearest] == keys[likely], nearest, -1)
        return found

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - self._bits)
        ).view(np.int64)


# The constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX64_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of unsigned 64-bit values in which each bit depends on all input bits."""
    values = values + GOLDEN_RATIO_64
    for shift, factor in zip((30, 27), _MIX64_MULTIPLIERS, strict=True):
        values ^= values >> np.uint64(shift)
        values *= factor
    return values ^ (values >> np.uint64(31))


def sizes_to_bounds(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where rows of these sizes begin when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_arange(starts: np.ndarray, sizes: np.ndarray) -> RaggedArray:
    """Row i counts up from `starts[i]`, for `sizes[i]` steps."""
    bounds = sizes_to_bounds(sizes)
    return RaggedArray(
        np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes), bounds
    )


def changes(*columns: np.ndarray) -> np.ndarray:
    """True for the first entry, and wherever a column differs from the entry before."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last index of each run, given a mask of where runs begin."""
    bounds = np.append(np.flatnonzero(begins), len(begins))
    return bounds[:-1], bounds[1:] - 1


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """A mask of the positions that lie in any of the half-open ranges."""
    starts, ends = starts.clip(0, length), ends.clip(0, length)
    filled = starts < ends
    opened, closed = (
        np.bincount(at[filled], minlength=length + 1) for at in (starts, ends)
    )
    return np.cumsum(opened - closed)[:length] > 0
