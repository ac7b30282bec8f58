"""Rolling medians and ranks over the trailing window frames of a sorted Arrow batch.

Spark re-sorts a sliding frame for every row, which is quadratic in the frame size. This module queries all frames
of a batch in a vectorized wavelet matrix traversal ("The wavelet matrix", SPIRE 2012): one NumPy
pass per bit of the distinct value count, regardless of frame size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from clickloom.functions.batches import SPAN, iter_independent_chunks
from clickloom.runtime import register_module_by_value

register_module_by_value(__name__)

# Input columns: the value and its frequency weight. The SPAN column defines each row's frame.
VALUE, WEIGHT = "_value", "_weight"

# Takes values, weights and each row's frame start index. Frames end at the current row, inclusive.
Statistic = Callable[[np.ndarray, np.ndarray, np.ndarray], pa.Array]


def append_statistic(
    batches: Iterator[pa.RecordBatch], statistic: Statistic, name: str
) -> Iterator[pa.RecordBatch]:
    """Compute the statistic over each row's frame and append it as column ``name``."""
    for chunk in iter_independent_chunks(batches):
        start = np.arange(1, chunk.num_rows + 1) - chunk[SPAN].to_numpy()
        weights = chunk[WEIGHT].to_numpy().astype(np.int64)
        result = statistic(chunk[VALUE].fill_null(0).to_numpy(), weights, start)
        yield from chunk.append_column(name, result).to_batches()


def median(values: np.ndarray, weights: np.ndarray, start: np.ndarray) -> pa.Array:
    """Return each frame's weighted median (the mean of its two middle values), or null if its total weight is 0."""
    distinct, codes = np.unique(values, return_inverse=True)
    cum_weights = _prefix_sums(weights)
    total = cum_weights[1:] - cum_weights[start]

    def value_at(rank: np.ndarray) -> np.ndarray:
        code, _ = _descend(
            codes,
            weights,
            start,
            lambda _, weight_below: (weight_below <= rank) & (total > 0),
        )
        return distinct[code].astype(np.float64)

    return pa.array(
        (value_at((total - 1) // 2) + value_at(total // 2)) / 2, mask=total == 0
    )


def count_below(values: np.ndarray, weights: np.ndarray, start: np.ndarray) -> pa.Array:
    """Return the weighted count of values in each frame that are less than the current row's value."""
    codes = np.unique(values, return_inverse=True)[1]
    return pa.array(
        _descend(codes, weights, start, lambda bit, _: (codes >> bit) & 1 == 1)[1]
    )


def count_at_most(
    values: np.ndarray, weights: np.ndarray, start: np.ndarray
) -> pa.Array:
    """Return the weighted count of values in each frame that are less than or equal to the current row's value."""
    codes = np.unique(values, return_inverse=True)[1]
    return pa.array(
        _descend(codes, weights, start, lambda bit, _: ((codes + 1) >> bit) & 1 == 1)[1]
    )


def apply_to_counts(
    reducer: Callable, values: np.ndarray, weights: np.ndarray, start: np.ndarray
) -> pa.Array:
    """Call ``reducer(distinct values, counts)`` on each frame with nonzero weight. ``start`` must be non-decreasing."""
    distinct, codes = np.unique(values, return_inverse=True)
    counts = np.zeros(len(distinct), np.int64)
    prev_left = 0
    results = []
    for right, left in enumerate(start.tolist()):
        counts[codes[right]] += weights[right]
        np.subtract.at(counts, codes[prev_left:left], weights[prev_left:left])
        # Find the frame's distinct codes by scanning the frame or the counts array, whichever is cheaper.
        present = (
            np.unique(codes[left : right + 1])
            if 16 * (right - left) < len(counts)
            else counts.nonzero()[0]
        )
        present = present[counts[present] > 0]
        prev_left = left
        results.append(
            float(reducer(distinct[present], counts[present])) if len(present) else None
        )
    return pa.array(results, pa.float64())


def _descend(
    codes: np.ndarray,
    weights: np.ndarray,
    start: np.ndarray,
    should_set_bit: Callable[[int, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Select a code per frame, most significant bit first; return it and the total weight of smaller codes."""
    stop = np.arange(1, len(codes) + 1)
    selected_codes = np.zeros(len(codes), dtype=np.int64)
    weight_below = np.zeros(len(codes), dtype=np.int64)
    for bit in reversed(range(int(codes.max() + 1).bit_length())):
        is_zero = (codes >> bit) & 1 == 0
        zero_rank = _prefix_sums(is_zero)
        cum_zero_weights = _prefix_sums(weights * is_zero)
        weight_below_if_set = (
            weight_below + cum_zero_weights[stop] - cum_zero_weights[start]
        )
        is_set = should_set_bit(bit, weight_below_if_set)
        selected_codes |= is_set.astype(np.int64) << bit
        weight_below = np.where(is_set, weight_below_if_set, weight_below)
        start = np.where(
            is_set, zero_rank[-1] + start - zero_rank[start], zero_rank[start]
        )
        stop = np.where(is_set, zero_rank[-1] + stop - zero_rank[stop], zero_rank[stop])
        sort_order = np.argsort(~is_zero, kind="stable")
        codes = codes[sort_order]
        weights = weights[sort_order]
    return selected_codes, weight_below


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(values)))
