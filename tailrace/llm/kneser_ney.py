"""Interpolated Kneser-Ney models (Chen and Goodman, 1998) with a shared backoff distribution.

Each n-gram is packed into a long, `TOKEN_BITS` bits per token, with the last token in the low bits.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tailrace.llm.arrays import SortedKeyIndex

TOKEN_BITS = 20
MAX_ORDER = 63 // TOKEN_BITS


class _NgramLevel:
    """Discounted probabilities and per-context backoff weights for one n-gram order."""

    def __init__(
        self, ngrams: np.ndarray, counts: np.ndarray, length: int, discount: float
    ):
        contexts, context_indices = np.unique(ngrams >> TOKEN_BITS, return_inverse=True)
        totals = np.bincount(context_indices, counts)
        self._grams = SortedKeyIndex(ngrams)
        self._contexts = SortedKeyIndex(contexts)
        self._length = length
        # The trailing entries are the defaults for unseen n-grams and unseen contexts.
        self._kept = np.append((counts - discount) / totals[context_indices], 0)
        self._left_over = np.append(discount * np.bincount(context_indices) / totals, 1)

    def interpolate(
        self, ngrams: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        """Interpolate this order's probabilities with those of the next lower order."""
        ngrams = _get_ngram_suffix(ngrams, self._length)
        backoff_weights = self._left_over[self._contexts.find(ngrams >> TOKEN_BITS)]
        return (
            self._kept[self._grams.find(ngrams)] + backoff_weights * lower_order_probs
        )


class ClassModels:
    """One Kneser-Ney model per class over token ids 0 to `n_tokens - 1`.

    Lower orders use continuation counts: the number of distinct tokens preceding each n-gram. Each
    class's unigrams back off to continuation counts pooled across all classes, so an expression
    that is rare in one class gets a probability consistent with its use elsewhere.

    Args:
        class_counts: For each class, its distinct n-grams in ascending order and their counts.
    """

    def __init__(
        self,
        class_counts: Sequence[tuple[np.ndarray, np.ndarray]],
        order: int,
        n_tokens: int,
        discount: float = 0.75,
    ):
        def build_levels(ngrams: np.ndarray, counts: np.ndarray) -> list[_NgramLevel]:
            levels = []
            for length in range(order, 0, -1):
                levels.append(_NgramLevel(ngrams, counts, length, discount))
                ngrams, counts = np.unique(
                    _get_ngram_suffix(ngrams, length - 1), return_counts=True
                )
            return levels[::-1]

        ngrams, counts = map(np.concatenate, zip(*class_counts, strict=True))
        pooled_ngrams, inverse = np.unique(ngrams, return_inverse=True)
        shared_unigrams = build_levels(pooled_ngrams, np.bincount(inverse, counts))[0]
        self._classes = [
            [shared_unigrams, *build_levels(*ngram_counts)]
            for ngram_counts in class_counts
        ]
        self._n_tokens = n_tokens

    def probabilities(self, label: int, ngrams: np.ndarray) -> np.ndarray:
        """Return P(last token | context) for each n-gram under the model for class `label`."""
        probabilities = np.full(len(ngrams), 1 / self._n_tokens)
        for level in self._classes[label]:
            probabilities = level.interpolate(ngrams, probabilities)
        return probabilities


def _get_ngram_suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & ((1 << TOKEN_BITS * length) - 1)
