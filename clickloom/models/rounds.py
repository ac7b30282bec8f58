"""Exact AUC after each boosting round, computed in one pass over the examples."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from clickloom.models.binning import (
    distinct_bins,
    deduplicate_bins,
    group_batches,
    to_bins,
)
from clickloom.models.boosting import CLASSES
from clickloom.models.download_model import DownloadModel
from clickloom.models.trees import VALUE_STEP, row_slices, add_tree_predictions
from clickloom.operators.auc import auc_from_half_wins, grouped_auc
from clickloom.runtime import register_module_by_value

register_module_by_value(__name__)

# Limits, in rows and in total values, for broadcasting the positive examples to every task.
_FEW_POSITIVES = 2_000_000
_FEW_VALUES = 16_000_000
_ROWS_AT_ONCE = 2_000_000
# Below this limit, a margin and its row's encoded click count fit into one 64-bit sort key.
_LARGEST_PACKED_MARGIN = 2**10
_WINS = pa.schema(
    {"round_no": pa.int32(), "half_wins": pa.decimal128(38, 0), "negatives": pa.int64()}
)
_SCORES = pa.schema(
    {
        "round_no": pa.int32(),
        "score": pa.float64(),
        "positives": pa.int64(),
        "negatives": pa.int64(),
    }
)

# A bin matrix with one row per feature, and each example's click count for one class.
BinnedClicks = tuple[np.ndarray, np.ndarray]


class EvaluationSet:
    """Examples for model evaluation: ``width`` feature columns first, then ``positives`` and ``negatives``.

    If there are few positive examples, they are broadcast to every task, which counts concordant pairs and returns
    one row per round. Otherwise the scores are range-partitioned. Both plans count the same pairs.
    """

    def __init__(self, examples: DataFrame, width: int) -> None:
        self._examples = examples.select(*examples.columns[:width], *CLASSES)
        broadcast_limit = min(
            _FEW_POSITIVES, _FEW_VALUES // len(self._examples.columns)
        )
        positives_df = self._examples.where(col("positives") > 0)
        self._positives = (
            positives_df.toArrow() if positives_df.count() <= broadcast_limit else None
        )

    def aucs(self, model: DownloadModel, first_round: int = 1) -> DataFrame:
        """Return ``round_no`` and ``auc``, which is null if a class is absent. Empty input returns no rows."""
        margin_bound = sum(max(map(abs, tree.values)) for tree in model.trees)
        if self._positives is None or margin_bound >= _LARGEST_PACKED_MARGIN:
            return grouped_auc(self._scores(model, first_round), ["round_no"]).select(
                "round_no", "auc"
            )
        num_positives = lit(sum(self._positives["positives"].to_pylist()))
        auc = auc_from_half_wins(F.sum("half_wins"), num_positives, F.sum("negatives"))
        return self._wins(model, first_round).groupBy("round_no").agg(auc.alias("auc"))

    def _wins(self, model: DownloadModel, first_round: int) -> DataFrame:
        positives = _merge_clicks(
            [_bin_class_examples(self._positives, model, "positives")]
        )

        def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # The positives are re-sorted for each group of batches.
            for group in group_batches(
                (_bin_class_examples(batch, model, "negatives") for batch in batches),
                _ROWS_AT_ONCE,
            ):
                bins, negatives = _merge_clicks(group)
                rankings = (
                    _sorted_scores_by_round(model, *binned, first_round)
                    for binned in (positives, (bins, negatives))
                )
                num_negatives = int(negatives.sum())
                rows = [
                    {
                        "round_no": round_no,
                        "half_wins": _half_wins(*pos_ranked, *neg_ranked),
                        "negatives": num_negatives,
                    }
                    for round_no, (pos_ranked, neg_ranked) in enumerate(
                        zip(*rankings), max(first_round, 1)
                    )
                ]
                yield pa.RecordBatch.from_pylist(rows, _WINS)

        return self._examples.mapInArrow(count_pairs, from_arrow_schema(_WINS))

    def _scores(self, model: DownloadModel, first_round: int) -> DataFrame:
        def count_by_score(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bins, *class_counts = _aggregate_examples(batch, model)
                for round_no, margins in _margins_by_round(model, bins, first_round):
                    scores, inverse = np.unique(margins, return_inverse=True)
                    counts = (
                        np.bincount(inverse, clicks).astype(np.int64)
                        for clicks in class_counts
                    )
                    yield pa.record_batch(
                        [np.full(len(scores), round_no, np.int32), scores, *counts],
                        schema=_SCORES,
                    )

        return self._examples.mapInArrow(count_by_score, from_arrow_schema(_SCORES))


def _aggregate_examples(
    examples: pa.RecordBatch | pa.Table, model: DownloadModel
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct bin combinations in ``examples`` with their positive and negative counts."""
    bins, inverse = distinct_bins(examples.columns[: len(model.edges)], model.edges)
    return bins, *(
        np.bincount(inverse, examples[name].to_numpy()).astype(np.int64)
        for name in CLASSES
    )


def _margins_by_round(
    model: DownloadModel, bins: np.ndarray, first_round: int
) -> Iterator[tuple[int, np.ndarray]]:
    margins = np.zeros(bins.shape[1])
    for round_no, tree in enumerate(model.trees, 1):
        margins = margins + tree.predict(bins)
        if round_no >= first_round:
            yield round_no, margins


def _bin_class_examples(
    examples: pa.RecordBatch | pa.Table, model: DownloadModel, name: str
) -> BinnedClicks:
    """Return the bins and click counts of the examples that have clicks in class ``name``."""
    bins = to_bins(
        [column.to_numpy() for column in examples.columns[: len(model.edges)]],
        model.edges,
    )
    clicks = examples[name].to_numpy()
    return bins.compress(clicks > 0, axis=1), clicks[clicks > 0]


def _merge_clicks(batches: Iterable[BinnedClicks]) -> BinnedClicks:
    bins, clicks = (np.hstack(parts) for parts in zip(*batches))
    bins, inverse = deduplicate_bins(bins)
    return bins, np.bincount(inverse, clicks).astype(np.int64)


def _sorted_scores_by_round(
    model: DownloadModel, bins: np.ndarray, clicks: np.ndarray, first_round: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each round's ascending scores and their click counts, which are encoded in the sort key's low bits.

    The next round overwrites both arrays.
    """
    unique_counts, keys = np.unique(clicks, return_inverse=True)
    keys, bits = keys.astype(np.int64), len(unique_counts).bit_length()
    start = max(first_round, 1) - 1
    keys += (
        add_tree_predictions(np.zeros(len(keys)), bins, model.trees[:start])
        / VALUE_STEP
    ).astype(np.int64) << bits
    scores, codes, counts = (np.empty_like(keys) for _ in range(3))
    for tree in model.trees[start:]:
        deltas = np.rint(np.divide(tree.values, VALUE_STEP)).astype(np.int64) << bits
        leaves = tree.route(bins)
        for rows in row_slices(len(keys)):
            keys[rows] += deltas.take(leaves[rows], mode="clip")
        scores[:] = keys
        scores.sort()
        unique_counts.take(
            np.bitwise_and(scores, (1 << bits) - 1, out=codes), out=counts, mode="clip"
        )
        yield np.right_shift(scores, bits, out=scores), counts


def _half_wins(
    pos_scores: np.ndarray,
    pos_counts: np.ndarray,
    neg_scores: np.ndarray,
    neg_counts: np.ndarray,
) -> int:
    """Count two per concordant pair and one per tie, without overflow. ``neg_scores`` must be sorted."""
    cum_neg = np.zeros(len(neg_counts) + 1, np.int64)
    neg_counts.cumsum(out=cum_neg[1:])
    half_wins = (
        cum_neg[neg_scores.searchsorted(pos_scores, "left")]
        + cum_neg[neg_scores.searchsorted(pos_scores, "right")]
    )
    if 2 * int(cum_neg[-1]) * int(pos_counts.sum()) < 2**63:
        return int(pos_counts @ half_wins)
    return sum(map(operator.mul, pos_counts.tolist(), half_wins.tolist()))
