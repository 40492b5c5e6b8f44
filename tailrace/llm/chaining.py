"""Chains the seed matches between two word sequences, and aligns the words along a chain."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple


class Match(NamedTuple):
    """A match of `length` words, starting at `x` in a document and `y` in its source."""

    x: int
    y: int
    length: int

    @property
    def x_end(self) -> int:
        """The exclusive end offset in the document."""
        return self.x + self.length

    @property
    def y_end(self) -> int:
        """The exclusive end offset in the source."""
        return self.y + self.length


class Alignment(NamedTuple):
    """Two aligned half-open word ranges, with their match and edit counts."""

    x: int
    x_end: int
    y: int
    y_end: int
    matches: int
    edits: int


class FenwickMax:
    """A Fenwick tree for prefix maxima over `size` entries, with O(log n) updates and queries."""

    def __init__(self, size: int, lowest: tuple[float, int]):
        self._tree = [lowest] * (size + 1)
        self._lowest = lowest

    def offer(self, index: int, value: tuple[float, int]) -> None:
        """Update the entry at `index` if `value` is greater."""
        index += 1
        while index < len(self._tree):
            self._tree[index] = max(self._tree[index], value)
            index += index & -index

    def best(self, count: int) -> tuple[float, int]:
        """Return the maximum of the first `count` entries."""
        prefix_max = self._lowest
        while count:
            prefix_max = max(prefix_max, self._tree[count])
            count &= count - 1
        return prefix_max


def drop_redundant_matches(matches: Sequence[Match]) -> list[Match]:
    """Drop matches whose document range is already covered by neighbouring matches.

    In periodic text, every word starts a match with the same source position.
    """
    result: list[Match] = []
    for match in sorted(matches, key=lambda match: (match.x, -match.length)):
        if result and match.x_end <= result[-1].x_end:
            continue
        if len(result) > 1 and match.x <= result[-2].x_end:
            result.pop()
        result.append(match)
    return result


def chains(matches: Sequence[Match], gap_cost: float) -> Iterator[list[Match]]:
    """Partition matches into collinear chains, best first (Abouelhoda and Ohlebusch, 2005).

    A chain's score is its total match length minus `gap_cost` per gap word in either sequence.
    Because the gap cost is linear, a match's best predecessor is a prefix maximum over source end
    offsets, among the matches that have already ended in the document.
    """
    matches = sorted(matches)
    y_ends = sorted({match.y_end for match in matches})
    score_tree = FenwickMax(len(y_ends), (float("-inf"), -1))
    open_matches = sorted(range(len(matches)), key=lambda i: -matches[i].x_end)
    scores, predecessors = [], []
    for match in matches:
        while matches[open_matches[-1]].x_end <= match.x:
            closed_match = matches[i := open_matches.pop()]
            priority = scores[i] + gap_cost * (closed_match.x_end + closed_match.y_end)
            score_tree.offer(bisect_left(y_ends, closed_match.y_end), (priority, i))
        priority, i = score_tree.best(bisect_right(y_ends, match.y))
        gain = priority - gap_cost * (match.x + match.y)
        scores.append(match.length + max(gain, 0))
        predecessors.append(i if gain > 0 else -1)

    unused = set(range(len(matches)))
    for i in sorted(unused, key=lambda i: -scores[i]):
        chain = []
        while i in unused:
            unused.remove(i)
            chain.append(matches[i])
            i = predecessors[i]
        if chain:
            yield chain[::-1]


class Aligner:
    """Aligns words greedily along a chain, keeping the segments that meet `min_identity`.

    After a mismatch, the alignment resumes at the nearest point, at most `max_gap` edits away,
    where two consecutive words match. The edit count is an upper bound on the edit distance.
    """

    def __init__(self, min_identity: float, max_gap: int):
        self._min_identity = min_identity
        self._max_gap = max_gap
        jumps = ((dx, dy) for dx in range(max_gap + 1) for dy in range(max_gap + 1))
        self._jumps = sorted(jumps, key=lambda jump: (max(jump), -min(jump)))[1:]

    def align(
        self, words: list[int], source: list[int], anchors: Sequence[tuple[int, int]]
    ) -> list[Alignment]:
        """Extend in both directions from each anchor (a match start) and merge nearby runs."""
        runs, x_end, y_end = [], 0, 0
        for (x, y), (x_next, y_next) in pairwise([*anchors, (len(words), len(source))]):
            left_runs = list(self._extend(words[x_end:x][::-1], source[y_end:y][::-1]))
            runs += [
                Match(x - run.x_end, y - run.y_end, run.length)
                for run in reversed(left_runs)
            ]
            right_runs = self._extend(words[x:x_next], source[y:y_next])
            runs += [Match(x + run.x, y + run.y, run.length) for run in right_runs]
            x_end, y_end = (runs[-1].x_end, runs[-1].y_end) if runs else (x, y)
        return self._joined(runs)

    def _extend(self, words: list[int], source: list[int]) -> Iterator[Match]:
        """Yield runs of matching words, scanning both lists from the start."""
        x = 0
        y = 0
        n_words = len(words)
        n_source = len(source)
        while x < n_words and y < n_source:
            start = x
            while x < n_words and y < n_source and words[x] == source[y]:
                x, y = x + 1, y + 1
            if x > start:
                yield Match(start, y - (x - start), x - start)
                continue
            for dx, dy in self._jumps:
                i, j = x + dx, y + dy
                if i < n_words and j < n_source and words[i] == source[j]:
                    if (
                        i + 1 == n_words
                        or j + 1 == n_source
                        or words[i + 1] == source[j + 1]
                    ):
                        x, y = i, j
                        break
            else:
                return

    def _joined(self, runs: list[Match]) -> list[Alignment]:
        """Merge runs where each side's score covers the gap penalty, preserving `min_identity`."""
        match_reward = 1 - self._min_identity
        edit_penalty = self._min_identity
        alignments: list[Alignment] = []
        for run in runs:
            right = Alignment(run.x, run.x_end, run.y, run.y_end, run.length, 0)
            while alignments:
                left = alignments[-1]
                gap = max(right.x - left.x_end, right.y - left.y_end)
                min_score = min(
                    side.matches * match_reward - side.edits * edit_penalty
                    for side in (left, right)
                )
                if gap * edit_penalty > min_score or gap > self._max_gap:
                    break
                matches = left.matches + right.matches
                edits = left.edits + gap + right.edits
                right = Alignment(
                    alignments.pop().x, right.x_end, left.y, right.y_end, matches, edits
                )
            alignments.append(right)
        return alignments
