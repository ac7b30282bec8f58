"""Tests for SimHash fingerprints and Hamming distance search against brute-force references."""

import itertools
import random
from collections import Counter

import pytest
import regex
import xxhash

from clickloom.llm.__main__ import main
from clickloom.llm.simhash import fingerprint, find_near_duplicates, find_near_pairs
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support import collect_rows, session_settings

SPARK_HASH_SEED = 42


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text):
    terms = set(regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())) or {text}
    weighted_hashes = [
        (xxhash.xxh64_intdigest(term.encode(), SPARK_HASH_SEED), len(term))
        for term in terms
    ]
    bit_sums = (
        sum(
            weight if term_hash >> bit & 1 else -weight
            for term_hash, weight in weighted_hashes
        )
        for bit in range(64)
    )
    return to_signed_int64(
        sum(1 << bit for bit, bit_sum in enumerate(bit_sums) if bit_sum > 0)
    )


def test_edge_case_fingerprints_match_reference(odd_docs):
    fingerprints_df = fingerprint(odd_docs)
    assert collect_rows(fingerprints_df, "doc_id") == [
        (doc_id, reference_simhash(text or ""))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert find_near_duplicates(fingerprint(no_docs)).collect() == []


@pytest.mark.parametrize(
    ("radius", "key_blocks", "slice_size"),
    [(3, 2, 1024), (4, 1, 8), (0, 1, 8), (2, 3, 16)],
)
def test_search_finds_each_near_duplicate_exactly_once(
    spark, capsys, radius, key_blocks, slice_size
):
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(400)
    )
    fingerprints = [
        to_signed_int64(rng.choice([*centres, *centres[2:3] * 4]) ^ mask)
        for mask in flip_masks
    ]
    fingerprints_df = spark.createDataFrame(
        [*enumerate(fingerprints), (400, None)], "doc_id long, fingerprint long"
    ).checkpoint()

    neighbour_ids = [
        [
            doc_id
            for doc_id, other in enumerate(fingerprints)
            if distance(query, other) <= radius
        ]
        for query in fingerprints
    ]
    actual_df = find_near_duplicates(fingerprints_df, radius, key_blocks, slice_size)
    assert collect_rows(actual_df, "doc_id") == [
        (doc_id, fingerprints[doc_id], len(ids) - 1, ids[0])
        for doc_id, ids in enumerate(neighbour_ids)
    ]

    pairs_df = find_near_pairs(fingerprints_df, radius, key_blocks, slice_size)
    expected = (
        (*pair, distance(*pair))
        for pair in itertools.combinations(sorted(set(fingerprints)), 2)
    )
    assert sorted(collect_rows(pairs_df)) == [
        pair for pair in expected if pair[2] <= radius
    ]
    pairs_df.explain()
    assert not regex.search(
        "Python|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_cli_job_finds_duplicate_texts(spark, small_data, delivered, tmp_path):
    with session_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        main(["document_fingerprints", small_data, str(tmp_path / "prints")])
    neighbour_counts = dict(
        collect_rows(
            spark.read.parquet(str(tmp_path / "prints")).select("doc_id", "n_near")
        )
    )
    text_counts = Counter(row["text"] for row in delivered)
    assert all(
        neighbour_counts[row["doc_id"]] >= text_counts[row["text"]] - 1
        for row in delivered
    )
    assert sum(count == 0 for count in neighbour_counts.values()) > len(delivered) / 2
