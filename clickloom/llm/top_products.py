"""Exact top-k inner-product search over buckets of vectors with similar norms (Teflioudi et al., "LEMP", 2015).

If a query's k-th best score is t and a bucket's largest norm is l, a candidate needs a cosine similarity of at least
t / (|query| * l). If this local threshold exceeds 1, the bucket and all buckets with smaller norms are skipped. If it
is high, candidates are pruned using the query's largest coordinates; otherwise they are pruned by norm alone.
The remaining candidates are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    signum,
    size,
    transform,
    when,
    xxhash64,
)

from clickloom.llm.arrays import iter_key_groups

# A bucket ends at the maximum row count or, past the minimum, where norms fall below this fraction of its largest.
_BUCKET_ROWS = 1024
_FEWEST_BUCKET_ROWS = 64
_BUCKET_SPREAD = 0.9
_QUERY_BATCH_SIZE = 512
_COORDINATE_PRUNING_THRESHOLD = 0.7
_FOCUS_SHARE = 4

# Relative tolerance on the pruning bounds, so that rounding errors never prune a tie.
_MARGIN = 1e-9
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_MAX_COMPONENT = 1e150


def top_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    scale: float = 1024.0,
    block_values: int = 1 << 22,
    stripe_values: int = 1 << 25,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` inner products.

    Both inputs have ``vec_id`` and ``embedding``. Components are quantized to ``floor(scale * x)``, so scores are
    exact integers, clamped to the 64-bit range. Ties go to the smaller id, and self-matches by id are excluded.
    Rows are dropped if the id, the vector or a component is null or not finite. Rows are deduplicated by id, keeping
    the lexicographically greatest vector. Vectors with fewer dimensions are padded with zeros.

    Each task holds one block of at most about ``block_values`` query components in memory and streams one stripe
    of the vectors in descending order of norm.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, vectors = _quantize_vectors(queries, scale), _quantize_vectors(
        vectors, scale
    )
    shapes = [
        df.agg(count("*"), F.max(size("vector"))).first() for df in (queries, vectors)
    ]
    dim = max(1, *(shape[1] or 0 for shape in shapes))
    num_blocks = max(1, -(-shapes[0][0] * (dim + 2 * k) // block_values))
    num_cores = vectors.sparkSession.sparkContext.defaultParallelism
    num_stripes = max(-(-num_cores // num_blocks), shapes[1][0] * dim // stripe_values)

    def hash_partition_id(num_partitions: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(num_partitions))

    def explode_ids(num_partitions: int) -> Column:
        return explode(sequence(lit(0), lit(num_partitions - 1)))

    query_df = queries.withColumn("stripe", explode_ids(num_stripes)).withColumn(
        "block", hash_partition_id(num_blocks)
    )
    vector_df = vectors.withColumn("block", explode_ids(num_blocks)).withColumn(
        "stripe", hash_partition_id(num_stripes)
    )
    union_df = query_df.withColumn("is_query", lit(True)).unionByName(
        vector_df.withColumn("is_query", lit(False))
    )
    tiled_df = union_df.withColumn(
        "tile", (col("block") * num_stripes + col("stripe")).cast("int")
    )
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
    sorted_df = tiled_df.repartitionById(num_blocks * num_stripes, "tile").withColumn(
        "squared_length", squared_norm
    )
    sorted_df = sorted_df.sortWithinPartitions(
        "tile", desc("is_query"), desc("squared_length")
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tile in iter_key_groups(batches, "tile"):
            top_k = None
            for (is_query,), group in iter_key_groups(tile, "is_query"):
                if is_query:
                    top_k = TopKScores(
                        *_as_matrix(pa.concat_batches(list(group)), dim), k
                    )
                elif top_k:
                    for batch in group:
                        top_k.offer(*_as_matrix(batch, dim))
            if top_k:
                yield top_k.to_batch()

    search_input_df = sorted_df.select("tile", "is_query", "vec_id", "vector")
    candidates_df = search_input_df.mapInArrow(
        search_partition, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


class TopKScores:
    """Track the running top k for a block of queries. ``verified`` counts the products computed after pruning."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self._ids = ids
        self._queries = queries
        self._k = k
        self._lengths = np.linalg.norm(queries, axis=1)
        self._focus = np.argsort(-np.abs(queries), axis=1)[
            :, : max(1, queries.shape[1] // _FOCUS_SHARE)
        ].copy()
        self._scores = np.full((len(ids), k), _LOWEST)
        self._holders = np.zeros((len(ids), k), np.int64)
        self._filled = np.zeros((len(ids), k), bool)
        self.verified = 0

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Update the top k with candidate vectors, one bucket at a time. Pass vectors with larger norms first."""
        norms = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-norms, kind="stable")
        start = 0
        while start < len(order):
            bucket = order[start : start + _BUCKET_ROWS]
            bucket = bucket[
                : max(
                    _FEWEST_BUCKET_ROWS,
                    np.sum(norms[bucket] >= _BUCKET_SPREAD * norms[bucket[0]]),
                )
            ]
            self._search_bucket(ids[bucket], vectors[bucket], norms[bucket])
            start += len(bucket)

    def to_batch(self) -> pa.RecordBatch:
        indices = self._filled.nonzero()
        columns = [self._ids[indices[0]], self._holders[indices], self._scores[indices]]
        return pa.record_batch(columns, ["query_id", "vec_id", "score"])

    def _search_bucket(
        self, ids: np.ndarray, vectors: np.ndarray, norms: np.ndarray
    ) -> None:
        upper_bounds = self._lengths * norms[0]
        thresholds = np.where(
            self._filled[:, -1] & (self._scores[:, -1] > _LOWEST),
            self._scores[:, -1],
            -np.inf,
        )
        thresholds -= _MARGIN * upper_bounds
        is_active = thresholds <= upper_bounds
        use_coordinate_pruning = is_active & (
            thresholds > _COORDINATE_PRUNING_THRESHOLD * upper_bounds
        )

        norm_pruning_rows = np.flatnonzero(is_active & ~use_coordinate_pruning)
        for start in range(0, len(norm_pruning_rows), _QUERY_BATCH_SIZE):
            rows = norm_pruning_rows[start : start + _QUERY_BATCH_SIZE]
            min_norm = (thresholds[rows] / np.maximum(self._lengths[rows], 1)).min()
            num_candidates = np.sum(norms >= min_norm)
            self._verify(rows, ids[:num_candidates], vectors[:num_candidates])

        columns = (
            np.ascontiguousarray(vectors.T) if use_coordinate_pruning.any() else None
        )
        for row in np.flatnonzero(use_coordinate_pruning):
            query_focus = self._queries[row, self._focus[row]]
            vec_focus = columns[self._focus[row]]
            query_residual_sq = (
                self._lengths[row] ** 2 * (1 + _MARGIN) - query_focus @ query_focus
            )
            vec_residual_sq = norms**2 * (1 + _MARGIN) - np.einsum(
                "ij,ij->j", vec_focus, vec_focus
            )
            mask = (
                query_focus @ vec_focus
                + np.sqrt(query_residual_sq) * np.sqrt(vec_residual_sq)
                >= thresholds[row]
            )
            self._verify(np.array([row]), ids[mask], vectors[mask])

    def _verify(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        if not len(ids):
            return
        id_order = np.argsort(ids)
        ids = ids[id_order]
        scores = _exact_products(self._queries[rows], vectors[id_order])
        self.verified += scores.size
        # Keep k + 1 candidates, since one may be a self-match. Among ties, only the smallest ids are needed.
        limit = min(self._k + 1, len(ids))
        cutoff = np.maximum(
            np.partition(scores, -limit, axis=1)[:, -limit], self._scores[rows, -1]
        )[:, None]
        tied = scores == cutoff
        selected = ((scores > cutoff) | tied & (tied.cumsum(axis=1) <= limit)) & (
            self._ids[rows, None] != ids
        )
        (new_rows, new_columns), filled = selected.nonzero(), self._filled[rows]
        query_indices = np.concatenate([new_rows, filled.nonzero()[0]])
        vec_ids = np.concatenate([ids[new_columns], self._holders[rows][filled]])
        scores = np.concatenate([scores[selected], self._scores[rows][filled]])
        order = np.lexsort((vec_ids, ~scores, query_indices))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_indices[order], query_indices[order]
        )
        order = order[ranks < self._k]
        ranks = ranks[ranks < self._k]
        indices = rows[query_indices[order]], ranks
        self._scores[indices], self._holders[indices], self._filled[indices] = (
            scores[order],
            vec_ids[order],
            True,
        )


def _exact_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute inner products in float64 if every partial sum is exact, otherwise in arbitrary-precision integers."""
    if np.abs(queries).sum(axis=1).max() * np.abs(vectors).max() < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    to_int = np.frompyfunc(int, 1, 1)
    return np.clip(to_int(queries) @ to_int(vectors).T, _LOWEST, _HIGHEST).astype(
        np.int64
    )


def _quantize_vectors(df: DataFrame, scale: float) -> DataFrame:
    def quantize(component: Column) -> Column:
        scaled = component * scale
        clamped = signum(scaled) * least(F.abs(scaled), lit(_MAX_COMPONENT))
        return when(F.abs(scaled) < 2.0**53, floor(scaled).cast("double")).otherwise(
            clamped
        )

    embedding = col("embedding").cast("array<double>")
    valid_df = df.filter(
        isnotnull("vec_id") & forall(embedding, lambda x: F.abs(x) < float("inf"))
    )
    grouped = valid_df.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return grouped.agg(transform(F.max(embedding), quantize).alias("vector"))


def _as_matrix(batch: pa.RecordBatch, dim: int) -> tuple[np.ndarray, np.ndarray]:
    matrix = np.zeros((batch.num_rows, dim))
    matrix[np.arange(dim) < batch["vector"].value_lengths().to_numpy()[:, None]] = (
        batch["vector"].flatten()
    )
    return batch["vec_id"].to_numpy(), matrix
