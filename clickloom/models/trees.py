"""A single gradient-boosted tree: per-block histogram computation and level-wise growth from merged histograms.

Splits and leaf values follow the second-order rule of Chen and Guestrin, "XGBoost", 2016.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np

from clickloom.functions.thinning import thin_counts
from clickloom.models.settings import BoostingSettings
from clickloom.runtime import register_module_by_value

register_module_by_value(__name__)

# Gradients and leaf values are quantized to multiples of these steps, so their sums are exact in any order.
_GRADIENT_STEP, VALUE_STEP = 2.0**-20, 2.0**-30
_LARGEST_NEWTON_STEP = 4.0
# Trees share a histogram only if the block has at least this many rows per cell. This does not affect the sums.
_ROWS_PER_CELL = 3
# Rows are processed in chunks of this size so that they fit in the CPU cache.
_STRIP_ROWS = 16_000
# Two features share a joint histogram only up to this many cells, so that it also fits in the cache.
_MOST_PAIRED_CELLS = 100_000
_LEAVES_PER_LOOKUP = 4096
_ROUTES_AT_ONCE = 120_000


class Block(NamedTuple):
    """A partition's training examples: one row of ``bins`` per feature, per-class click counts and current log-odds."""

    number: int
    bins: np.ndarray
    positives: np.ndarray
    negatives: np.ndarray
    margins: np.ndarray

    def after(self, trees: Iterable[Tree]) -> Block:
        """Return a copy of the block with the trees' predictions added to its margins."""
        return self._replace(
            margins=add_tree_predictions(self.margins, self.bins, trees)
        )


class Split(NamedTuple):
    """A split of ``node``: rows whose ``feature`` bin exceeds ``last_bin`` go right; all other rows go left."""

    node: int
    feature: int
    last_bin: int
    gain: float


class Tree(NamedTuple):
    """A decision tree, stored as per-level splits and leaf values."""

    number: int
    levels: tuple[tuple[Split, ...], ...] = ()
    values: tuple[float, ...] = (0.0,)

    def route(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row."""
        nodes = np.zeros(bins.shape[1], np.min_scalar_type(len(self.values)))
        for splits in self.levels:
            go_right = np.zeros(len(nodes), bool)
            for node, feature, last_bin, _ in splits:
                go_right |= (nodes == node) & (bins[feature] > last_bin)
            nodes = nodes + nodes + go_right.view(np.uint8)
        return nodes

    def predict(self, bins: np.ndarray) -> np.ndarray:
        return np.take(self.values, self.route(bins))


class Forest:
    """An array-backed ensemble that vectorizes prediction across trees for batches of a few thousand rows."""

    def __init__(self, trees: Sequence[Tree]) -> None:
        trees = merge_equivalent_trees(trees)
        self._depth = max((len(tree.levels) for tree in trees), default=0)
        shape = len(trees), 2**self._depth
        self._features = np.zeros(shape, np.int32)
        self._values = np.zeros(shape)
        self._last_bins = np.full(shape, np.iinfo(np.uint8).max, np.uint8)
        for index, tree in enumerate(trees):
            self._values[index, :: shape[1] // len(tree.values)] = tree.values
            for level, splits in enumerate(tree.levels):
                for node, feature, last_bin, _ in splits:
                    (
                        self._features[index, 2**level + node],
                        self._last_bins[index, 2**level + node],
                    ) = (feature, last_bin)

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """Return the sum of all trees' predictions for each row."""
        total = np.zeros(bins.shape[1])
        trees_per_batch = _ROUTES_AT_ONCE // (bins.shape[1] + 1) or 1
        for start in range(0, len(self._values), trees_per_batch):
            tree_slice = slice(start, start + trees_per_batch)
            for values, leaves in zip(
                self._values[tree_slice], self._route(bins, tree_slice)
            ):
                total += values.take(leaves, mode="clip")
        return total

    def _route(self, bins: np.ndarray, tree_slice: slice) -> np.ndarray:
        features = self._features[tree_slice]
        last_bins = self._last_bins[tree_slice]
        nodes = np.zeros(
            (len(features), bins.shape[1]), np.min_scalar_type(2**self._depth)
        )
        for level in range(self._depth):
            go_right = np.zeros(nodes.shape, bool)
            for node, index in enumerate(range(2**level, 2 ** (level + 1))):
                go_right |= (nodes == node) & (
                    bins.take(features[:, index], axis=0) > last_bins[:, index, None]
                )
            nodes = nodes + nodes + go_right.view(np.uint8)
        return nodes


def row_slices(row_count: int) -> list[slice]:
    """Return slices that split the rows into cache-sized chunks."""
    return [
        slice(start, start + _STRIP_ROWS) for start in range(0, row_count, _STRIP_ROWS)
    ]


def merge_equivalent_trees(trees: Iterable[Tree]) -> list[Tree]:
    """Merge trees with identical splits by summing their leaf values, preserving the total prediction exactly."""
    trees_by_splits = {}
    for tree in trees:
        splits = tuple(tuple(split[:3] for split in level) for level in tree.levels)
        if existing := trees_by_splits.get(splits):
            tree = tree._replace(
                values=tuple(map(sum, zip(existing.values, tree.values)))
            )
        trees_by_splits[splits] = tree
    return list(trees_by_splits.values())


def add_tree_predictions(
    margins: np.ndarray, bins: np.ndarray, trees: Iterable[Tree]
) -> np.ndarray:
    """Return ``margins`` plus the trees' predictions, using one lookup table per group of trees."""
    margins = margins.copy()
    for group in _group_trees(
        merge_equivalent_trees(trees), min(_LEAVES_PER_LOOKUP, len(margins))
    ):
        values = np.ravel(reduce(np.add.outer, (tree.values for tree in group)))
        cells = _cells(bins, group)
        for chunk in row_slices(len(margins)):
            margins[chunk] += values.take(cells[chunk], mode="clip")
    return margins


def compute_histograms(
    block: Block, trees: Iterable[Tree], settings: BoostingSettings
) -> np.ndarray:
    """Sum gradients and hessians by node, feature and bin, concatenating the trees along the node axis.

    Click counts are a third statistic only if ``min_leaf_rows > 1``, since a split with an empty child has no gain.
    """
    histograms, stats = [], None
    max_nodes = (
        len(block.margins) // (_ROWS_PER_CELL * (settings.max_bins + 1))
        if settings.row_share == 1
        else 0
    )
    for group in _group_trees(trees, max_nodes):
        if stats is None or settings.row_share != 1:
            stats = _compute_gradient_stats(
                block.margins, *_sample_clicks(block, group[0], settings), settings
            )
        histograms += _sums_by_node(block.bins, group, stats, settings.max_bins + 1)
    return np.concatenate(histograms, axis=1)


def grow_level(tree: Tree, histograms: np.ndarray, settings: BoostingSettings) -> Tree:
    """Add a level using each node's highest-gain split, given the tree's ``histograms`` over all examples."""
    left = histograms.cumsum(axis=-1)
    parent = left[..., -1:]
    right = parent - left

    def structure_score(stats: np.ndarray) -> np.ndarray:
        return stats[0] ** 2 / (stats[1] + settings.leaf_penalty)

    allowed = _sample_features(histograms.shape[2], tree, settings)[:, None]
    if settings.min_leaf_rows > 1:
        allowed = allowed & (np.minimum(left[2], right[2]) >= settings.min_leaf_rows)
    gains = np.where(
        allowed,
        structure_score(left) + structure_score(right) - structure_score(parent),
        0,
    )
    splits, child_stats = [], []
    for node, node_gains in enumerate(gains):
        feature, last_bin = divmod(int(node_gains.argmax()), node_gains.shape[1])
        if node_gains[feature, last_bin] > 0:
            splits.append(
                Split(node, feature, last_bin, float(node_gains[feature, last_bin]))
            )
        else:
            last_bin = -1
        child_stats += (
            left[:2, node, feature, last_bin],
            right[:2, node, feature, last_bin],
        )
    gradients, hessians = np.transpose(child_stats)
    steps = np.clip(
        -gradients / (hessians + settings.leaf_penalty),
        -_LARGEST_NEWTON_STEP,
        _LARGEST_NEWTON_STEP,
    )
    values = _round_to_step(settings.rate * steps, VALUE_STEP)
    return Tree(tree.number, (*tree.levels, tuple(splits)), tuple(values.tolist()))


def prior_margin(positives: float, negatives: float) -> float:
    """Return the initial log-odds for boosting."""
    return float(
        _round_to_step(math.log((positives + 1) / (negatives + 1)), VALUE_STEP)
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(margins, -700)))


def _group_trees(trees: Iterable[Tree], max_nodes: int) -> list[list[Tree]]:
    """Group consecutive trees while the product of their leaf counts is at most ``max_nodes``."""
    groups = []
    for tree in trees:
        if (
            groups
            and math.prod(len(member.values) for member in (*groups[-1], tree))
            <= max_nodes
        ):
            groups[-1].append(tree)
        else:
            groups.append([tree])
    return groups


def _cells(bins: np.ndarray, trees: Sequence[Tree]) -> np.ndarray:
    """Encode each row's combination of leaves across the trees as a single cell index."""
    cells = np.zeros(
        bins.shape[1], np.min_scalar_type(math.prod(len(tree.values) for tree in trees))
    )
    for tree in trees:
        cells *= len(tree.values)
        cells += tree.route(bins)
    return cells


def _sums_by_node(
    bins: np.ndarray, trees: Sequence[Tree], stats: Sequence[np.ndarray], bin_count: int
) -> list[np.ndarray]:
    """Aggregate the rows once by leaf combination, then marginalize to get each tree's histogram."""
    leaf_counts = [len(tree.values) for tree in trees]
    cells = _cells(bins, trees)
    sums = [
        _sums_by_cell(bins, cells, stat, math.prod(leaf_counts), bin_count)
        for stat in stats
    ]
    hists = []
    axes = range(1, len(trees) + 1)
    shape = (len(bins), *leaf_counts, bin_count)
    for axis in axes:
        packed, *clicks = (
            total.reshape(shape).sum(tuple(other for other in axes if other != axis))
            for total in sums
        )
        hists.append(
            np.stack(
                [packed.real * _GRADIENT_STEP, packed.imag * _GRADIENT_STEP, *clicks]
            ).swapaxes(1, 2)
        )
    return hists


def _sums_by_cell(
    bins: np.ndarray,
    cells: np.ndarray,
    stat: np.ndarray,
    cell_count: int,
    bin_count: int,
) -> np.ndarray:
    """Sum a statistic by feature, cell and bin, two features per pass if their joint histogram is small."""
    group_size = (
        2
        if cell_count * bin_count**2
        <= min(_MOST_PAIRED_CELLS, len(cells) // _ROWS_PER_CELL)
        else 1
    )
    flat_indices = np.empty(
        len(cells), np.min_scalar_type(cell_count * bin_count**group_size)
    )
    sums = []
    for start in range(0, len(bins), group_size):
        features = bins[start : start + group_size]
        flat_indices[:] = cells
        for feature_bins in features:
            flat_indices *= bin_count
            flat_indices += feature_bins
        joint_hist = np.zeros((cell_count, *[bin_count] * len(features)), stat.dtype)
        for chunk in row_slices(len(cells)):
            np.add.at(
                joint_hist.ravel(), flat_indices[chunk].astype(np.intp), stat[chunk]
            )
        sums += (
            [joint_hist.sum(axis=2), joint_hist.sum(axis=1)]
            if len(features) == 2
            else [joint_hist]
        )
    return np.array(sums)


def _compute_gradient_stats(
    margins: np.ndarray,
    positives: np.ndarray,
    negatives: np.ndarray,
    settings: BoostingSettings,
) -> list[np.ndarray]:
    """Return the gradient-hessian pairs, plus the click counts if ``min_leaf_rows > 1``.

    Each pair is quantized to whole gradient steps and packed into a complex number, so one addition sums both.
    """
    grad_hess = np.empty(len(margins), complex)
    for chunk in row_slices(len(margins)):
        clicks = negatives[chunk].astype(float)
        for quantized, component in zip(
            _probabilities_and_hessians(margins[chunk]),
            (grad_hess.real, grad_hess.imag),
        ):
            np.multiply(clicks, quantized, out=component[chunk])
    positive_indices = np.flatnonzero(positives > 0)
    probabilities, hessians = _probabilities_and_hessians(margins[positive_indices])
    weighted_positives = positives[positive_indices] * float(settings.positive_weight)
    total_weight = weighted_positives + negatives[positive_indices]
    grad_hess.real[positive_indices] = np.rint(
        total_weight * probabilities - weighted_positives / _GRADIENT_STEP
    )
    grad_hess.imag[positive_indices] = np.rint(total_weight * hessians)
    return (
        [grad_hess, negatives.astype(float) + positives]
        if settings.min_leaf_rows > 1
        else [grad_hess]
    )


def _probabilities_and_hessians(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``sigmoid`` and its derivative in whole gradient steps, using in-place operations."""
    probabilities = np.negative(margins)
    np.exp(probabilities.clip(-700, 700, out=probabilities), out=probabilities)
    probabilities += 1
    np.rint(
        np.divide(1 / _GRADIENT_STEP, probabilities, out=probabilities),
        out=probabilities,
    )
    hessians = probabilities * -_GRADIENT_STEP
    hessians += 1
    hessians *= probabilities
    return probabilities, np.rint(hessians, out=hessians)


def _sample_clicks(
    block: Block, tree: Tree, settings: BoostingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Subsample each example's click counts, which is equivalent to sampling each click independently."""
    if settings.row_share == 1:
        return block.positives, block.negatives
    rng = np.random.default_rng([settings.seed, tree.number, block.number, 1])
    return thin_counts(block.positives, settings.row_share, rng), thin_counts(
        block.negatives, settings.row_share, rng
    )


def _sample_features(count: int, tree: Tree, settings: BoostingSettings) -> np.ndarray:
    order = np.random.default_rng([settings.seed, tree.number]).permutation(count)
    return order < max(1, round(settings.feature_share * count))


def _round_to_step(values: np.ndarray | float, step: float) -> np.ndarray:
    return np.rint(values * (1 / step)) * step
