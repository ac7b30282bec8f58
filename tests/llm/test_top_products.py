"""Tests for top-k inner product search against a brute-force reference."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from clickloom.llm import queries
from clickloom.llm.top_products import TopKScores, top_products
from tests.support import assert_same_table, collect_rows, run_sql

SCHEMA = "vec_id long, embedding array<double>, score string, vector string"


def brute_force_top_k(query_vectors, candidate_vectors, k):
    results = []
    for query_id, query in sorted(query_vectors.items()):
        scores = [
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidate_vectors.items()
        ]
        ranked = sorted(
            (-max(-(2**63), min(score, 2**63 - 1)), vec_id)
            for score, vec_id in scores
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def sample(kind):
    rng = np.random.default_rng(6)
    noise = rng.normal(size=(4_000, 16))
    if kind == "uneven-lengths":
        return np.floor(noise * rng.lognormal(4, 1.5, (4_000, 1)))
    if kind == "clustered":
        clustered_vectors = 12 * np.eye(16)[rng.integers(0, 16, 4_000)] + noise
        return np.floor(
            1024
            * clustered_vectors
            / np.linalg.norm(clustered_vectors, axis=1, keepdims=True)
        )
    return np.sign(np.round(noise[:, :3]))


@pytest.mark.parametrize(
    ("kind", "most_verified"),
    [("uneven-lengths", 0.1), ("clustered", 0.4), ("ties", 1)],
)
def test_pruning_reduces_comparisons_without_changing_results(kind, most_verified):
    vectors = sample(kind)
    ids = np.random.default_rng(7).permutation(len(vectors))
    top_k = TopKScores(ids[:20], vectors[:20], 5)
    top_k.offer(ids, vectors)
    vectors_by_id = dict(zip(ids.tolist(), vectors.astype(int).tolist()))
    expected = brute_force_top_k(
        {vec_id: vectors_by_id[vec_id] for vec_id in ids[:20].tolist()},
        vectors_by_id,
        5,
    )
    assert sorted(zip(*top_k.to_batch().to_pydict().values())) == sorted(
        (q, v, score) for q, _, v, score in expected
    )
    assert top_k.verified <= most_verified * 20 * len(vectors)


@pytest.mark.parametrize("k", [3, 200])
def test_edge_case_vectors_match_brute_force_across_blocks_and_stripes(spark, k):
    rng = np.random.default_rng(8)
    valid_vectors = dict(enumerate(rng.normal(size=(60, 3)).round(1).tolist(), -10))
    valid_vectors |= {
        60: [0.0] * 3,
        61: [],
        62: [1.0],
        63: [-1e-30, 1e12, 1.0],
        64: [3e38, 0.0, 0.0],
        65: valid_vectors[0],
    }
    invalid_rows = [
        (70, None),
        (71, [1.0, None]),
        (72, [math.nan]),
        (73, [-math.inf]),
        (None, [9.0]),
        (62, [0.5]),
    ]
    rows = [*valid_vectors.items(), (0, valid_vectors[0]), *invalid_rows]
    vectors_df = spark.createDataFrame(
        [(*row, "extra", "extra") for row in rows], SCHEMA
    ).checkpoint()
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in valid_vectors.items()
    }
    actual_df = top_products(
        vectors_df, vectors_df, k, block_values=50 * k, stripe_values=40
    )
    assert collect_rows(actual_df, "query_id", "rank") == brute_force_top_k(
        quantized, quantized, k
    )
    assert (
        top_products(vectors_df, vectors_df.limit(0), k)
        .union(top_products(vectors_df.limit(0), vectors_df, k))
        .collect()
        == []
    )


def test_job_matches_reference_sql(spark, small_data):
    actual = queries.top_inner_products(spark, small_data).toArrow()
    assert (
        actual.num_rows
        >= pq.read_metadata(f"{small_data}/embeddings.parquet").num_rows // 10
    )
    assert_same_table(actual, run_sql(queries.TOP_INNER_PRODUCTS_SQL, small_data))
