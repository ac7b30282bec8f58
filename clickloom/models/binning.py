"""Feature binning for histogram-based trees.

A value's bin index is the number of its feature's edges that are less than or equal to it. The first edge is negative
infinity, which reserves bin 0 for missing values so that a single split can isolate them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnan, lit, when, xxhash64

from clickloom.functions.columns import named
from clickloom.models.settings import BoostingSettings
from clickloom.runtime import register_module_by_value

register_module_by_value(__name__)

Edges = tuple[tuple[float, ...], ...]


def feature_values(features: Sequence[str]) -> list[Column]:
    """Cast features to double, replacing null with NaN so that no row is dropped."""
    return [
        coalesce(named(name).cast("double") + 0.0, lit(math.nan)) for name in features
    ]


def compute_bin_edges(
    examples: DataFrame,
    columns: Sequence[str],
    settings: BoostingSettings,
    row_count: int = 0,
) -> Edges:
    """Compute bin edges as midpoints between quantiles of the ``bin_sample`` examples with the smallest hashes.

    ``row_count`` is used to estimate a hash cutoff, which avoids sorting every row. It does not affect the edges.
    """
    row_hash = xxhash64(lit(settings.seed), *columns)
    features_df = examples.select(*columns)

    def collect_sample(df: DataFrame) -> pa.Table:
        return df.orderBy(row_hash, *columns).limit(settings.bin_sample).toArrow()

    sample, num_candidates = None, settings.bin_sample * 5 // 4 + 100
    if num_candidates < row_count:
        sample = collect_sample(
            features_df.filter(row_hash < 2**64 * num_candidates // row_count - 2**63)
        )
    if sample is None or sample.num_rows < settings.bin_sample:
        sample = collect_sample(features_df)
    quantiles = (
        _capped_quantiles(column.to_numpy(), settings.max_bins)
        for column in sample.columns
    )
    return tuple(
        (-math.inf, *((values[:-1] / 2 + values[1:] / 2).tolist() or [0.0]))
        for values in quantiles
    )


def with_bins(df: DataFrame, columns: Sequence[str], edges: Edges) -> DataFrame:
    """Replace the values of ``columns`` with their bin indices."""
    bucket_cols = [f"{column}_bucket" for column in columns]
    splits = [[*col_edges, math.inf] for col_edges in edges]
    bucketizer = Bucketizer(
        splitsArray=splits,
        inputCols=list(columns),
        outputCols=bucket_cols,
        handleInvalid="keep",
    )
    bin_exprs = {
        column: when(isnan(column), 0).otherwise(col(bucket_col) + 1).cast("short")
        for column, bucket_col in zip(columns, bucket_cols)
    }
    return bucketizer.transform(df).withColumns(bin_exprs).drop(*bucket_cols)


def to_bins(columns: Sequence[np.ndarray], edges: Edges) -> np.ndarray:
    """Convert feature arrays to bin indices inside a task. This is the NumPy equivalent of ``with_bins``."""
    bins = [
        np.searchsorted(col_edges, values, "right") * ~np.isnan(values)
        for values, col_edges in zip(columns, edges)
    ]
    return np.array(bins, np.uint8)


def distinct_bins(
    columns: Sequence[pa.Array], edges: Edges
) -> tuple[np.ndarray, np.ndarray]:
    """Bin a batch and return its distinct bin combinations and each row's index into them."""
    return deduplicate_bins(to_bins([column.to_numpy() for column in columns], edges))


def deduplicate_bins(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct combinations of already binned values and each row's index into them."""
    order = np.lexsort(bins[::-1])
    sorted_bins = bins.take(order, axis=1)
    is_first = np.ones(len(order), bool)
    is_first[1:] = (sorted_bins[:, 1:] != sorted_bins[:, :-1]).any(axis=0)
    inverse = np.empty_like(order)
    inverse[order] = is_first.cumsum() - 1
    return sorted_bins.compress(is_first, axis=1), inverse


def group_batches(
    batches: Iterable[tuple[np.ndarray, np.ndarray]], min_rows: int
) -> Iterator[list[tuple]]:
    """Yield groups of ``(bins, counts)`` batches with at least ``min_rows`` rows. The last group may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch[0].shape[1]
        if buffered_rows >= min_rows:
            yield buffer
            buffer, buffered_rows = [], 0
    if buffer:
        yield buffer


def _capped_quantiles(sample: np.ndarray, max_bins: int) -> np.ndarray:
    """Compute quantiles with each value's count capped at one bin's size, so that frequent values waste no bins."""
    values, counts = np.unique(sample[np.isfinite(sample)], return_counts=True)
    if len(values) > max_bins:
        remaining_rows = np.cumsum(np.sort(counts))[::-1][:max_bins]
        rows_per_bin = (remaining_rows / np.arange(max_bins, 0, -1)).min()
        cum_counts = np.cumsum(np.minimum(counts, rows_per_bin))
        values = values[
            np.unique(
                np.searchsorted(cum_counts, np.linspace(0, cum_counts[-1], max_bins))
            )
        ]
    # An edge cannot separate values so close together that no double lies between them.
    return values[np.diff(values, prepend=-np.inf) > 2 * np.spacing(np.abs(values))]
