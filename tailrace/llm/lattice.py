"""Word probabilities under a subword vocabulary, marginalised over all segmentations.

Each word is prefixed with the boundary marker and forms a lattice with one arc per occurrence of a
vocabulary piece. The forward pass sums over all paths in log space (Kudo, 2018). Out-of-vocabulary
characters use byte fallback, so every word has a nonzero probability. The backward pass computes
each piece's expected count, which is used to re-estimate its probability.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from os import PathLike
from typing import NamedTuple

import numpy as np

from tailrace.llm.arrays import GOLDEN_RATIO_64, SortedKeyIndex, sizes_to_bounds

BOUNDARY = "\N{LOWER ONE EIGHTH BLOCK}"
# Offset in the Zipf-Mandelbrot law: a piece's frequency is proportional to 1 / (rank + offset).
ZIPF_OFFSET = 2.7

_CODE_BITS = 21
_SLOT_BITS = 20
_CELLS_AT_ONCE = 1 << 16
# Node 0 is the trie root. Nodes 1-4 are the byte fallbacks for characters of that UTF-8 length.
_BYTE_NODES = np.arange(1, 5)


class _Chunk(NamedTuple):
    """Lattice arcs ending at a batch of characters, with their trie nodes and start and end states.

    The arcs for character i run from `bounds[i]` up to `bounds[i + 1]`. Similarly, `steps` holds
    the offsets of runs of characters at the same position in their words.
    """

    nodes: np.ndarray
    origins: np.ndarray
    targets: np.ndarray
    bounds: np.ndarray
    steps: np.ndarray


class Vocabulary:
    """Subword pieces and their natural log probabilities, stored in a trie of reversed pieces.

    Args:
        pieces: Log probability of each piece. Word-initial pieces start with `BOUNDARY`.
        byte_score: Log probability of each UTF-8 byte of an out-of-vocabulary character.
    """

    def __init__(self, pieces: Mapping[str, float], byte_score: float):
        child_by_edge: dict[int, int] = {}
        scores = [-math.inf, *(byte_score * _BYTE_NODES)]
        for piece, score in pieces.items():
            node = 0
            for character in reversed(piece):
                node = child_by_edge.setdefault(
                    node << _CODE_BITS | ord(character), len(scores)
                )
                if node == len(scores):
                    scores.append(-math.inf)
            scores[node] = score
        edges = sorted(child_by_edge)
        self._edges = SortedKeyIndex(np.array(edges, np.int64))
        self._targets = np.array([child_by_edge[edge] for edge in edges], np.int64)
        self._scores = np.array(scores)
        # Most edges hash to a slot without collisions, so their lookups skip the index search.
        self._edge_in_slot = np.full(1 << _SLOT_BITS, -1, np.int32)
        self._edge_in_slot[_slots(self._edges.keys)] = np.arange(len(edges))

    @classmethod
    def from_sentencepiece(cls, path: str | PathLike[str]) -> Vocabulary:
        """Load the vocabulary from a SentencePiece model file, without training."""
        return cls(*load_sentencepiece_scores(path))

    def log10_probabilities(self, words: Sequence[str]) -> np.ndarray:
        """Return the marginal log10 probability of each word."""
        forward, final_states = self._forward(words, self._chunks(words))
        return forward[final_states] / math.log(10)

    def expected_uses(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes of pieces in `words` and their expected counts over all segmentations."""
        chunks = list(self._chunks(words))
        forward, final_states = self._forward(words, chunks)
        # Posterior probability that a word's segmentation has a piece boundary at each state.
        state_probs = np.zeros(len(forward))
        state_probs[final_states] = 1
        expected_counts = np.zeros(len(self._scores))
        for nodes, origins, targets, bounds, steps in reversed(chunks):
            arc_probs = np.exp(
                forward[origins] + self._scores[nodes] - forward[targets]
            )
            for end, start in pairwise(bounds[steps[::-1]].tolist()):
                arc_probs[start:end] *= state_probs[targets[start:end]]
                state_probs[origins[start:end]] += arc_probs[start:end]
            expected_counts += np.bincount(nodes, arc_probs, len(expected_counts))
        nodes = np.flatnonzero(expected_counts)
        return nodes, expected_counts[nodes]

    def reweighted(self, nodes: np.ndarray, uses: np.ndarray) -> Vocabulary:
        """Return a copy with probabilities re-estimated from `expected_uses`, summing to 1.

        The current distribution acts as a prior weighted by one count per observed piece (Witten
        and Bell, 1991), so unseen pieces keep a nonzero probability.
        """
        weights = self._scores + math.log(np.minimum(uses, 1).sum() + 1)
        is_byte_node = np.isin(nodes, _BYTE_NODES)
        piece_nodes = nodes[~is_byte_node]
        weights[piece_nodes] = np.logaddexp(
            weights[piece_nodes], np.log(uses[~is_byte_node])
        )
        log_byte_counts = np.log((nodes * uses)[is_byte_node]) - math.log(256)
        byte_weight = np.logaddexp.reduce([weights[_BYTE_NODES[0]], *log_byte_counts])
        log_total = np.logaddexp.reduce(
            [*np.delete(weights, _BYTE_NODES), byte_weight + math.log(256)]
        )
        fitted = copy.copy(self)
        fitted._scores = weights - log_total
        fitted._scores[_BYTE_NODES] = (byte_weight - log_total) * _BYTE_NODES
        return fitted

    def _forward(
        self, words: Sequence[str], chunks: Iterable[_Chunk]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each lattice state's forward log probability and each word's final state."""
        # Each word has a start state, then one after the boundary marker and after each character.
        state_bounds = sizes_to_bounds([len(word) + 2 for word in words])
        forward = np.zeros(state_bounds[-1])
        for nodes, origins, targets, bounds, steps in chunks:
            scores = self._scores[nodes]
            for start, end in pairwise(steps.tolist()):
                arcs = slice(bounds[start], bounds[end])
                first_arcs = bounds[start:end]
                path_scores = forward[origins[arcs]] + scores[arcs]
                forward[targets[first_arcs]] = np.logaddexp.reduceat(
                    path_scores, first_arcs - arcs.start
                )
        return forward, state_bounds[1:] - 1

    def _chunks(self, words: Sequence[str]) -> Iterator[_Chunk]:
        marked_text = "".join(BOUNDARY + word for word in words)
        code_points = np.frombuffer(marked_text.encode("utf-32-le"), "<u4").astype(
            np.int64
        )
        bounds = sizes_to_bounds([len(word) + 1 for word in words])
        for word, positions, steps in _iter_cell_chunks(np.diff(bounds)):
            end_indices = bounds[word] + positions
            arc_cells, nodes, lengths = self._arcs(code_points, end_indices, positions)
            targets = (end_indices + word + 1)[arc_cells]
            yield _Chunk(
                nodes,
                targets - lengths,
                targets,
                sizes_to_bounds(np.bincount(arc_cells)),
                steps,
            )

    def _arcs(
        self, code_points: np.ndarray, end_indices: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the pieces that end at `end_indices`.

        Returns each piece's index into `end_indices` (ascending), its trie node and its length.
        """
        nodes = self._children(code_points[end_indices])
        char_nodes = nodes.copy()
        unknown = np.flatnonzero(self._scores[nodes] == -np.inf)
        char_nodes[unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], code_points[end_indices[unknown]], "right"
        )
        active = np.arange(len(end_indices))
        cells_by_length = [active]
        nodes_by_length = [char_nodes]
        while len(active):
            extendable = np.flatnonzero(
                (nodes > 0) & (positions[active] >= len(cells_by_length))
            )
            active = active[extendable]
            nodes = self._children(
                nodes[extendable] << _CODE_BITS
                | code_points[end_indices[active] - len(cells_by_length)]
            )
            matches = np.flatnonzero(self._scores[nodes] > -np.inf)
            cells_by_length.append(active[matches])
            nodes_by_length.append(nodes[matches])
        lengths = np.repeat(
            np.arange(1, len(cells_by_length) + 1), list(map(len, cells_by_length))
        )
        arc_cells = np.concatenate(cells_by_length)
        order = np.argsort(
            arc_cells.astype(np.min_scalar_type(len(end_indices) - 1)), kind="stable"
        )
        return arc_cells[order], np.concatenate(nodes_by_length)[order], lengths[order]

    def _children(self, keys: np.ndarray) -> np.ndarray:
        """Return the child node for each edge key, or the root if the edge is not in the trie."""
        if not len(self._targets):
            return np.zeros_like(keys)
        edge_indices = self._edge_in_slot[_slots(keys)].astype(np.int64)
        collisions = np.flatnonzero(
            (edge_indices >= 0) & (self._edges.keys[edge_indices] != keys)
        )
        edge_indices[collisions] = self._edges.find(keys[collisions])
        return self._targets[edge_indices] * (edge_indices >= 0)


def load_sentencepiece_scores(
    path: str | PathLike[str],
) -> tuple[dict[str, float], float]:
    """Load the normalised log probabilities of a model's pieces and of a fallback byte.

    Unigram model scores are already log probabilities. BPE model scores are negated integer merge
    ranks, which are converted to frequencies using Zipf's law. Each fallback byte gets the
    probability of the rarest piece.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = [
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    ]
    scores = np.array([model.get_score(i) for i in piece_ids])
    if np.array_equal(scores, np.rint(scores)):
        scores = -np.log(
            np.argsort(np.argsort(-scores, kind="stable")) + 1 + ZIPF_OFFSET
        )
    scores -= np.logaddexp.reduce([*scores, scores.min() + math.log(256)])
    return dict(
        zip(map(model.id_to_piece, piece_ids), scores.tolist(), strict=True)
    ), float(scores.min())


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - _SLOT_BITS)).view(
        np.int64
    )


def _iter_cell_chunks(
    lengths: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield all (word, position) cells in bounded chunks, with the offsets of equal-position runs.

    Each word's cells are yielded in position order, so words can be processed in lockstep.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    for start in range(0, len(lengths), _CELLS_AT_ONCE // 16):
        word_indices = longest_first[start : start + _CELLS_AT_ONCE // 16]
        active_counts = (
            len(word_indices) - np.cumsum(np.bincount(lengths[word_indices]))[:-1]
        )
        start_position = 0
        while start_position < len(active_counts):
            counts = active_counts[
                start_position : start_position
                + _CELLS_AT_ONCE // active_counts[start_position]
            ]
            bounds = sizes_to_bounds(counts)
            rank = np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)
            positions = np.repeat(start_position + np.arange(len(counts)), counts)
            yield word_indices[rank], positions, bounds
            start_position += len(counts)
