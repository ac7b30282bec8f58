"""Count the feature subsets that contain no excluded set, without enumerating them."""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache, reduce
from itertools import chain, groupby

import pyarrow as pa

from clickloom.runtime import register_module_by_value

register_module_by_value(__name__)

# Counts are serialized as strings because they can overflow fixed-width integers.
SUBSET_LOSSES_TYPE = pa.list_(
    pa.struct({"lost_at": pa.int64(), "subsets": pa.string()})
)

_COUNT_CACHE_SIZE = 1 << 16


class SubsetCounter:
    """Count the subsets of ``width`` features, including the empty set, that contain no excluded set."""

    def __init__(self, width: int) -> None:
        self.width, self.count = width, 2**width
        self._ruled_out: list[int] = []
        self._avoiding = lru_cache(_COUNT_CACHE_SIZE)(self._count_avoiding)
        self._bits = lru_cache(_COUNT_CACHE_SIZE)(_split_bits)

    def widen(self, width: int) -> None:
        """Increase the number of features to ``width``. Each new feature doubles the count."""
        self.width, self.count = width, self.count << width - self.width

    def rule_out(self, *feature_sets: Iterable[int]) -> int:
        """Exclude sets of feature indices and return the number of subsets pruned.

        A single set updates the count incrementally; multiple sets trigger a full recount.
        """
        masks = [
            sum(1 << index for index in feature_set) for feature_set in feature_sets
        ]
        prev_count = self.count
        if len(masks) == 1:
            residual_masks = frozenset(
                excluded & ~masks[0] for excluded in self._ruled_out
            )
            self.count -= self._avoiding(
                self.width - masks[0].bit_count(), residual_masks
            )
        else:
            self.count = self._avoiding(self.width, frozenset(self._ruled_out + masks))
        if self.count < prev_count:
            self._ruled_out += masks
        return prev_count - self.count

    def _count_avoiding(self, width: int, masks: frozenset[int]) -> int:
        """Count the subsets that contain none of the excluded ``masks``.

        Drops individually excluded features, multiplies the counts of independent components, and branches on
        the most frequent feature.
        """
        if 0 in masks:
            return 0
        singletons = sum(mask for mask in masks if mask.bit_count() == 1)
        width, masks = width - singletons.bit_count(), frozenset(
            mask for mask in masks if not mask & singletons
        )
        if not masks:
            return 2**width
        component = _find_connected_masks(min(masks), masks)
        num_connected = reduce(operator.or_, component).bit_count()
        if singletons or num_connected < width:
            return self._avoiding(num_connected, component) * self._avoiding(
                width - num_connected, masks - component
            )
        [(bit, _)] = Counter(chain.from_iterable(map(self._bits, masks))).most_common(1)
        without_bit = frozenset(mask for mask in masks if not mask & bit)
        with_bit = frozenset(mask & ~bit for mask in masks)
        return self._avoiding(width - 1, without_bit) + self._avoiding(
            width - 1, with_bit
        )


def branch_fates(widths: pa.Array, losses: pa.Array) -> pa.Array:
    """Count the subsets pruned at each step, for each ordered list of (step, excluded set) entries.

    The last entry of each result has a null step and holds the number of remaining subsets.
    """

    def count_pruned(width: int, exclusions: list[dict]) -> list[tuple]:
        counter = SubsetCounter(width)
        by_step = groupby(exclusions, operator.itemgetter("at"))
        pruned = [
            (step, str(counter.rule_out(*(entry["rest"] for entry in group))))
            for step, group in by_step
        ]
        return [*pruned, (None, str(counter.count))]

    return pa.array(
        list(map(count_pruned, widths.to_pylist(), losses.to_pylist())),
        SUBSET_LOSSES_TYPE,
    )


def _split_bits(mask: int) -> list[int]:
    return [
        1 << position for position in range(mask.bit_length()) if mask >> position & 1
    ]


def _find_connected_masks(component_mask: int, masks: frozenset[int]) -> frozenset[int]:
    while True:
        overlapping = frozenset(mask for mask in masks if mask & component_mask)
        expanded_mask = reduce(operator.or_, overlapping)
        if expanded_mask == component_mask:
            return overlapping
        component_mask = expanded_mask
