"""Build a bin-packing plan for sequences from a histogram of piece lengths.

Runtime and plan size scale with the sequence capacity, not with the number of pieces, because each combination of
lengths is reused as often as the counts allow.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class Pattern(NamedTuple):
    """A layout of ``runs``, given as (length, piece count) pairs, and the number of ``sequences`` that use it."""

    runs: tuple[tuple[int, int], ...]
    sequences: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack pieces longest first into exactly full sequences, then pack the remainder by best fit."""
    sum_index = SumIndex(counts, capacity)
    patterns = []
    residuals = {}
    for longest in sorted(counts, reverse=True):
        while sum_index.counts[longest]:
            selected = _exact_fill(sum_index, longest, capacity)
            if selected is None:
                residuals[longest] = int(sum_index.counts[longest])
                sum_index.consume(longest, residuals[longest])
                break
            num_sequences = int(
                min(
                    sum_index.counts[length] // repeats
                    for length, repeats in selected.items()
                )
            )
            patterns.append(
                Pattern(tuple(sorted(selected.items(), reverse=True)), num_sequences)
            )
            for length, repeats in selected.items():
                sum_index.consume(length, repeats * num_sequences)
    return patterns + _best_fit(residuals, capacity)


class SumIndex:
    """Counts of the singles, pairs and triples of available lengths, indexed by their sum."""

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        self._singles, self._pairs, self._triples = np.zeros(
            (3, capacity + 1), np.int64
        )
        for length in np.flatnonzero(self.counts):
            self._count_sums_with(length, 1)
            self._singles[length] = 1

    def consume(self, length: int, num_pieces: int) -> None:
        """Decrement the count for ``length`` and remove it from the index when the count reaches zero."""
        self.counts[length] -= num_pieces
        if not self.counts[length]:
            self._singles[length] = 0
            self._count_sums_with(length, -1)

    def complement(self, gap: int, available: np.ndarray) -> tuple[int, ...] | None:
        """Return the fewest lengths, at most three, that sum to ``gap`` within the ``available`` counts.

        Prefer the most balanced combination, which saves short pieces for small gaps that nothing else can fill.
        """
        if available[gap]:
            return (gap,)
        if self._pairs[gap] and (pair := _find_balanced_pair(gap, available)):
            return pair
        if self._triples[gap]:
            shortest = np.arange(gap // 3, 0, -1)
            for length in shortest[
                (available[shortest] > 0) & (self._pairs[gap - shortest] > 0)
            ].tolist():
                available[length] -= 1
                pair = _find_balanced_pair(gap - length, available)
                available[length] += 1
                if pair:
                    return (*pair, length)
        return None

    def _count_sums_with(self, length: int, sign: int) -> None:
        """Add or remove the ordered pairs and triples containing ``length``, which must not be set in ``_singles``."""
        empty_sum = np.ones(1, np.int64)
        updates = [
            (self._triples, 1, 3, self._pairs),
            (self._triples, 2, 3, self._singles),
            (self._triples, 3, 1, empty_sum),
            (self._pairs, 1, 2, self._singles),
            (self._pairs, 2, 1, empty_sum),
        ]
        for table, multiplicity, permutations, source in updates[::sign]:
            target = table[multiplicity * length :][: len(source)]
            target += sign * permutations * source[: len(target)]


def _find_balanced_pair(total: int, available: np.ndarray) -> tuple[int, int] | None:
    shorter = np.arange(total // 2, 0, -1)
    candidates = shorter[
        (available[shorter] > (2 * shorter == total)) & (available[total - shorter] > 0)
    ]
    return (total - int(candidates[0]), int(candidates[0])) if len(candidates) else None


def _exact_fill(sum_index: SumIndex, longest: int, capacity: int) -> Counter | None:
    """Start with one longest piece and greedily add the longest that fit until a complement fills the gap."""
    selected = Counter()
    gap = capacity
    available = sum_index.counts.copy()
    length, repeats = longest, 1
    while True:
        selected[length] += repeats
        available[length] -= repeats
        gap -= length * repeats
        complement = sum_index.complement(gap, available) if gap else ()
        if complement is not None:
            return selected + Counter(complement)
        candidates = np.flatnonzero(available[:gap])
        if not len(candidates):
            return None
        length = int(candidates[-1])
        repeats = int(np.clip(gap // length - 3, 1, available[length]))


def _best_fit(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack pieces by best-fit decreasing, updating identical sequences as a batch."""
    bins: list[tuple[int, Pattern]] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            index = bisect_left(bins, (length,))
            free_space, (runs, num_sequences) = (
                bins.pop(index)
                if index < len(bins)
                else (capacity, Pattern((), remaining))
            )
            repeats = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // repeats)
            insort(
                bins,
                (
                    free_space - repeats * length,
                    Pattern((*runs, (length, repeats)), num_filled),
                ),
            )
            if runs and num_filled < num_sequences:
                insort(bins, (free_space, Pattern(runs, num_sequences - num_filled)))
            remaining -= num_filled * repeats
    return [pattern for _, pattern in bins]
