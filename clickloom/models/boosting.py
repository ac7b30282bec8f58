"""Gradient boosting on the full training set, resumable after any tree.

MLlib's boosting cannot extend an existing model, so early stopping on a holdout would require repeated refitting.
Here executors cache the binned examples with their current log-odds. Each pass aggregates them into one fixed-size
histogram per task; a reducer sums these and chooses the splits, and only the trees are collected. Each pass grows
several consecutive trees by one level, so a tree costs one pass rather than one per level. A tree's final splits and
leaf values always use the exact gradients from all preceding trees. A single job runs many passes, propagating the
trees between them through a shuffle.
"""

from __future__ import annotations

import gc
import math
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from clickloom.models.binning import (
    compute_bin_edges,
    deduplicate_bins,
    group_batches,
    with_bins,
)
from clickloom.models.download_model import DownloadModel
from clickloom.models.settings import BoostingSettings
from clickloom.models.trees import (
    Block,
    Tree,
    grow_level,
    compute_histograms,
    prior_margin,
)
from clickloom.runtime import get_shared_folder, register_module_by_value

register_module_by_value(__name__)

CLASSES = ("positives", "negatives")

# Clicks are subsampled per block, so the number of blocks must depend only on the data.
_FEWEST_PER_BLOCK = 60_000
_MOST_PER_BLOCK = 500_000
_PLENTY_OF_BLOCKS = 256
# Task startup costs more than aggregating a block, so each task processes many. This does not affect the model.
_FEWEST_PER_TASK = 1_000_000
_MOST_PER_TASK = 4_000_000
_TREES_PER_STAGE, _STAGES_PER_CHECKPOINT = 12, 12
_HISTOGRAMS_PER_REDUCER = 64
_ROWS_PER_PACKING = 1_000_000
_MANY_OBJECTS = 20_000


class GrowthState(NamedTuple):
    """The trees ``finished`` since the blocks were last updated, and those still ``growing``."""

    finished: tuple[Tree, ...]
    growing: tuple[Tree, ...]

    def summary(self, block: Block, settings: BoostingSettings) -> np.ndarray:
        return compute_histograms(block.after(self.finished), self.growing, settings)

    def advanced(
        self, histograms: np.ndarray, settings: BoostingSettings
    ) -> GrowthState:
        """Add a level to each growing tree using one pass's summed histograms, and start the next tree when due."""
        offsets = np.cumsum([len(tree.values) for tree in self.growing])[:-1]
        trees = tuple(
            grow_level(*pair, settings)
            for pair in zip(self.growing, np.split(histograms, offsets, axis=1))
        )
        num_finished = int(len(trees[0].levels) == settings.depth)
        new_trees = (
            (Tree(trees[-1].number + 1),)
            if num_finished or settings.overlap_trees
            else ()
        )
        return GrowthState(
            self.finished + trees[:num_finished], trees[num_finished:] + new_trees
        )

    def passes_to_finish(self, tree_count: int, settings: BoostingSettings) -> int:
        later_passes = (tree_count - 1) * (
            1 if settings.overlap_trees else settings.depth
        )
        return settings.depth - len(self.growing[0].levels) + later_passes


class Booster:
    """Train one model on ``examples``: feature columns first, then the counts ``positives`` and ``negatives``.

    The model depends only on the content of the examples, not on row order, partitioning or session configuration.
    Use as a context manager to unpersist the cached blocks on exit.
    """

    def __init__(
        self, examples: DataFrame, features: Sequence[str], settings: BoostingSettings
    ) -> None:
        input_cols = examples.columns[: len(features)]
        examples = examples.select(*input_cols, *CLASSES)
        row_count, positives, negatives = examples.agg(
            F.count("*"), *map(F.sum, CLASSES)
        ).first()
        if not row_count:
            raise ValueError("too few labelled rows to both fit and evaluate a model")
        weight = settings.positive_weight or max(negatives, 1) / max(positives, 1)
        edges = compute_bin_edges(examples, input_cols, settings, row_count)
        self._settings = replace(settings, positive_weight=weight)
        self._model = DownloadModel(
            tuple(features), edges, prior_margin(weight * positives, negatives), ()
        )
        self._growing, self._stages = (Tree(0),), 0

        binned_df = with_bins(examples, input_cols, edges)
        max_rows = min(row_count, math.prod(len(col_edges) + 1 for col_edges in edges))
        if max_rows < row_count:
            # The task count is sized for distinct bin combinations, so pre-aggregate to avoid overloading those tasks.
            binned_df = binned_df.groupBy(*input_cols).agg(*map(F.sum, CLASSES))
        num_blocks = max(
            min(-(-max_rows // _FEWEST_PER_BLOCK), _PLENTY_OF_BLOCKS),
            -(-max_rows // _MOST_PER_BLOCK),
        )
        get_shared_folder(examples.sparkSession)
        num_tasks = min(
            num_blocks,
            _task_count(
                max_rows, examples.sparkSession.sparkContext.defaultParallelism
            ),
        )
        if settings.row_share == 1:
            # Without subsampling, any block layout gives the same sums, so minimize per-block histogram overhead.
            num_blocks = num_tasks * -(-max_rows // (num_tasks * _MOST_PER_BLOCK))
        self._blocks = _build_blocks(
            binned_df, input_cols, num_blocks, num_tasks, self._model.prior
        )
        self._cached = [self._blocks.persist(StorageLevel.MEMORY_AND_DISK)]

    def __enter__(self) -> Booster:
        return self

    def __exit__(self, *_: object) -> None:
        for blocks in self._cached:
            blocks.unpersist()

    def grow(self, tree_count: int) -> DownloadModel:
        """Train until the model has ``tree_count`` trees. Splitting training across calls gives the same model."""
        while (remaining := tree_count - self._model.tree_count) > 0:
            grow_stage = (
                _grow_in_task
                if self._blocks.getNumPartitions() == 1
                else _grow_across_tasks
            )
            state = GrowthState((), self._growing)
            finished, self._growing = grow_stage(
                self._blocks, state, remaining, self._settings
            )
            self._model = replace(self._model, trees=self._model.trees + finished)
            self._update_blocks(operator.methodcaller("after", finished))
        return self._model.first_trees(tree_count)

    def _update_blocks(self, update: Callable[[Block], Block]) -> None:
        """Update and cache the blocks. A lost block is recomputed from the last checkpoint in the shared folder."""
        while len(self._cached) > 1:
            self._cached.pop(0).unpersist()
        self._blocks = self._blocks.map(update).persist(StorageLevel.MEMORY_AND_DISK)
        self._cached.append(self._blocks)
        self._stages += 1
        if self._stages % _STAGES_PER_CHECKPOINT == 0:
            self._blocks.checkpoint()


def _task_count(row_count: int, num_cores: int) -> int:
    """Return the smallest task count that uses all cores in every wave, or fewer tasks for small inputs."""
    return min(
        -(-row_count // _FEWEST_PER_TASK),
        num_cores * -(-row_count // (num_cores * _MOST_PER_TASK)),
    )


def _grow_across_tasks(
    blocks: RDD, state: GrowthState, count: int, settings: BoostingSettings
) -> GrowthState:
    """Grow up to ``count`` trees across tasks. Stage size is capped because each pass reapplies its finished trees."""

    def aggregate_blocks(
        pairs: Iterable[tuple[Block, bytes]],
    ) -> list[tuple[bytes, np.ndarray]]:
        return _sum_histograms(
            (trees, GrowthState(*pickle.loads(trees)).summary(block, settings))
            for block, trees in pairs
        )

    def advance_state(parts: Iterable[tuple[bytes, np.ndarray]]) -> list[bytes]:
        [(trees, histograms)] = _sum_histograms(parts)
        return [
            cloudpickle.dumps(
                tuple(GrowthState(*pickle.loads(trees)).advanced(histograms, settings))
            )
        ]

    sum_blocks = _pickle_once(aggregate_blocks)
    choose_splits = _pickle_once(advance_state)
    state_rdd = blocks.context.parallelize([cloudpickle.dumps(tuple(state))], 1)
    for _ in range(state.passes_to_finish(min(count, _TREES_PER_STAGE), settings)):
        # The state is a single record, so the Cartesian product has one pair per block, in that block's partition.
        histograms_rdd = blocks.cartesian(state_rdd).mapPartitions(sum_blocks)
        while (
            num_reducers := -(
                -histograms_rdd.getNumPartitions() // _HISTOGRAMS_PER_REDUCER
            )
        ) > 1:
            histograms_rdd = histograms_rdd.repartition(num_reducers).mapPartitions(
                _sum_histograms
            )
        state_rdd = (
            histograms_rdd.repartition(1).mapPartitions(choose_splits).repartition(1)
        )
    return state_rdd.map(lambda trees: GrowthState(*pickle.loads(trees))).collect()[0]


def _sum_histograms(
    parts: Iterable[tuple[bytes, np.ndarray]],
) -> list[tuple[bytes, np.ndarray]]:
    """Sum partial histograms, all of which are paired with the same pickled trees."""
    trees, total = None, 0
    for trees, histograms in parts:
        total += histograms
    return [(trees, total)] if trees else []


def _pickle_once(step: Callable[[Iterable], list]) -> Callable[[Iterable], list]:
    """Pickle ``step`` once for all passes, since pickling it with its dependencies can take as long as running it."""
    pickled = cloudpickle.dumps(step)

    def run(records: Iterable) -> list:
        # Workers run GC after every task. Freeze library objects, as rescanning them can take longer than a short pass.
        if len(gc.get_objects()) > _MANY_OBJECTS:
            gc.freeze()
        return pickle.loads(pickled)(records)

    return run


def _grow_in_task(
    blocks: RDD, state: GrowthState, count: int, settings: BoostingSettings
) -> GrowthState:
    """Grow ``count`` trees within one task. A single partition needs no cross-task aggregation between passes."""

    def run_passes(task_blocks: Iterator[Block]) -> Iterator[GrowthState]:
        task_blocks, (finished, growing) = list(task_blocks), state
        while len(finished) < count:
            histograms = sum(
                compute_histograms(block, growing, settings) for block in task_blocks
            )
            newly_finished, growing = GrowthState((), growing).advanced(
                histograms, settings
            )
            task_blocks, finished = [
                block.after(newly_finished) for block in task_blocks
            ], finished + newly_finished
        yield GrowthState(finished, growing)

    return blocks.mapPartitions(run_passes).collect()[0]


def _build_blocks(
    binned_df: DataFrame,
    input_cols: Sequence[str],
    count: int,
    tasks: int,
    margin: float,
) -> RDD:
    """Hash the examples into ``count`` sorted blocks of distinct bin combinations, across ``tasks`` partitions.

    Examples are shuffled as packed binary chunks of their blocks, which is much cheaper than shuffling single rows.
    """
    num_features = len(input_cols)

    def unpack_chunk(chunk: Row) -> tuple[np.ndarray, np.ndarray]:
        bins = np.frombuffer(chunk.bins, np.uint8).reshape(num_features, -1)
        return bins, np.frombuffer(
            chunk.classes, f"u{len(chunk.classes) // (2 * bins.shape[1])}"
        ).reshape(2, -1)

    def pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = ([column.to_numpy() for column in batch.columns] for batch in batches)
        downcast = (
            (
                np.array(cols[:num_features], np.uint8),
                _downcast_counts(np.array(cols[num_features:])),
            )
            for cols in arrays
        )
        for group in group_batches(downcast, _ROWS_PER_PACKING):
            bins, counts = (np.hstack(parts) for parts in zip(*group))
            order = counts[2].argsort(kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(counts[2][order])) + 1):
                chunk = _aggregate_by_bins(
                    bins.take(rows, axis=1), counts[:2].take(rows, axis=1)
                )
                columns = [
                    counts[2][rows[:1]].astype(np.int32),
                    *([array.tobytes()] for array in chunk),
                ]
                yield pa.record_batch(columns, ["number", "bins", "classes"])

    def merge_chunks(chunks: Iterator[Row]) -> Iterator[Block]:
        for block_id, group in groupby(chunks, operator.attrgetter("number")):
            bins, class_counts = _aggregate_by_bins(
                *(np.hstack(parts) for parts in zip(*map(unpack_chunk, group)))
            )
            yield Block(
                block_id,
                bins,
                *map(_downcast_counts, class_counts),
                np.full(bins.shape[1], margin),
            )

    keyed_df = binned_df.withColumn(
        "_block", pmod(xxhash64(*input_cols), lit(count)).cast("int")
    )
    chunks_df = keyed_df.mapInArrow(
        pack_chunks, "number int, bins binary, classes binary"
    )
    return (
        chunks_df.repartitionById(tasks, col("number") % tasks)
        .sortWithinPartitions("number")
        .rdd.mapPartitions(merge_chunks)
    )


def _aggregate_by_bins(
    bins: np.ndarray, class_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct bin combinations and their click counts per class."""
    bins, inverse = deduplicate_bins(bins)
    totals = np.zeros((len(class_counts), bins.shape[1]), np.int64)
    for total, clicks in zip(totals, class_counts):
        np.add.at(total, inverse, clicks.astype(np.int64))
    return bins, _downcast_counts(totals)


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Downcast counts to the smallest dtype that holds them, since every pass rereads them."""
    dtype = np.min_scalar_type(counts.max(initial=0))
    return counts.astype(dtype if dtype.itemsize < 8 else np.int64)
