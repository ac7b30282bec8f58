"""Jaccard similarity join of two bounded lists of sorted sets, using a trie built on one side."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np

from clickloom.llm.arrays import run_bounds


@dataclass
class _Node:
    """A trie node with the elements on its incoming ``edge`` and size bounds for the sets in its subtree."""

    edge: np.ndarray
    smallest: int
    longest: int
    children: dict[int, _Node] = field(default_factory=dict)
    ending: list[int] = field(default_factory=list)


class SetTrie:
    """A path-compressed trie of arrays sorted in ascending order.

    ``sizes`` are the sets' full sizes; elements unique to one set may be omitted from the arrays.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray) -> None:
        elements = np.sort(np.concatenate(sets))
        self._universe = elements[run_bounds(elements)[:-1]]
        self._sizes = sizes
        self._root = _Node(np.empty(0, np.int32), int(sizes.min()), 0)
        self.visits = 0
        for index, (members, size) in enumerate(zip(sets, sizes.tolist())):
            self._insert(
                index, self._universe.searchsorted(members).astype(np.int32), size
            )

    def matches(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (set index, probe indices, overlaps) for each stored set that matches any probe at ``threshold``.

        All probes traverse the trie together, and each edge's overlap is computed once and reused for its subtree.
        A probe is pruned from a subtree when the upper bound on its overlap cannot reach the threshold.
        """
        bitsets = _ProbeBitsets(probes, self._universe)
        overlap_scale = threshold.numerator + threshold.denominator
        stack = [
            (self._root, 0, np.arange(len(probes)), np.zeros(len(probes), np.int64))
        ]
        while stack:
            node, depth, active_probes, overlap = stack.pop()
            if len(node.edge):
                max_overlap = overlap + np.minimum(
                    bitsets.count_from(active_probes, node.edge[0]),
                    node.longest - depth,
                )
                is_candidate = (
                    max_overlap * overlap_scale
                    >= (sizes[active_probes] + node.smallest) * threshold.numerator
                )
                if not is_candidate.any():
                    continue
                active_probes = active_probes[is_candidate]
                overlap = overlap[is_candidate] + bitsets.count_among(
                    active_probes, node.edge
                )
                self.visits += len(active_probes)
            for index in node.ending:
                is_match = (
                    overlap * overlap_scale
                    >= (sizes[active_probes] + self._sizes[index]) * threshold.numerator
                )
                if is_match.any():
                    yield index, active_probes[is_match], overlap[is_match]
            stack.extend(
                (child, depth + len(node.edge), active_probes, overlap)
                for child in node.children.values()
            )

    def _insert(self, index: int, ranks: np.ndarray, size: int) -> None:
        node, suffix = self._root, ranks
        while len(suffix):
            first_rank = int(suffix[0])
            child = node.children.setdefault(
                first_rank, _Node(suffix, size, len(ranks))
            )
            min_length = min(len(suffix), len(child.edge))
            mismatches = (child.edge[:min_length] != suffix[:min_length]).nonzero()[0]
            prefix_length = mismatches[0] if len(mismatches) else min_length
            if prefix_length < len(child.edge):
                split_node = _Node(
                    child.edge[:prefix_length],
                    child.smallest,
                    child.longest,
                    {int(child.edge[prefix_length]): child},
                )
                child.edge = child.edge[prefix_length:]
                child = node.children[first_rank] = split_node
            child.smallest, child.longest = min(child.smallest, size), max(
                child.longest, len(ranks)
            )
            node, suffix = child, suffix[prefix_length:]
        node.ending.append(index)


class _ProbeBitsets:
    """One bitset per probe, marking which elements of the universe it contains."""

    def __init__(self, probes: Sequence[np.ndarray], universe: np.ndarray) -> None:
        self._bits = np.zeros((len(probes), len(universe) // 64 + 1), np.uint64)
        for row, members in zip(self._bits, probes):
            ranks = universe.searchsorted(members)
            word_indices, masks = _to_bitset(
                ranks[universe.take(ranks, mode="clip") == members]
            )
            row[word_indices] = masks
        self._from_word = np.bitwise_count(self._bits)[:, ::-1].cumsum(
            axis=1, dtype=np.int32
        )[:, ::-1]

    def count_among(self, probes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        word_indices, masks = _to_bitset(ranks)
        return np.bitwise_count(self._bits[probes[:, None], word_indices] & masks).sum(
            axis=1, dtype=np.int64
        )

    def count_from(self, probes: np.ndarray, rank: int) -> np.ndarray:
        word, bit = divmod(int(rank), 64)
        return self._from_word[probes, word] - np.bitwise_count(
            self._bits[probes, word] & np.uint64((1 << bit) - 1)
        )


def _to_bitset(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    word_indices = ranks >> 6
    starts = run_bounds(word_indices)[:-1]
    return word_indices[starts], np.add.reduceat(
        np.uint64(1) << (ranks & 63).astype(np.uint64), starts
    )
