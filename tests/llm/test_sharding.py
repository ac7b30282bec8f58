"""Tests for sharding: balanced shard sizes, contiguous slots and few cross-shard links."""

import random
import zlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from clickloom.llm import queries
from clickloom.llm.sharding import assign_shards, equal_text_links, compute_move_quotas
from tests.llm.corpora import EDGE_CASE_TEXTS, deterministic_settings
from tests.support import collect_rows, session_settings


def check_shard_assignments(assignments, doc_ids, num_shards):
    """Assert one assignment per document, contiguous slots and balanced shards; return each document's shard."""
    assert sorted(doc_id for doc_id, _, _ in assignments) == sorted(doc_ids)
    slots = [
        sorted(slot for _, shard, slot in assignments if shard == shard_id)
        for shard_id in range(num_shards)
    ]
    assert all(
        shard_slots == list(range(len(shard_slots))) for shard_slots in slots
    ) and sum(map(len, slots)) == len(doc_ids)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    return {doc_id: shard for doc_id, shard, _ in assignments}


@deterministic_settings
@given(
    st.dictionaries(
        st.permutations(range(4)).map(lambda order: tuple(order[:2])),
        st.integers(1, 20),
    ),
    st.lists(st.integers(0, 9), min_size=4, max_size=4),
)
def test_move_quotas_respect_shard_capacity(demand, free_capacity):
    quotas, remaining_capacity = compute_move_quotas(demand, free_capacity)
    for move, requested in demand.items():
        assert (
            min(requested, demand.get(move[::-1], 0))
            <= quotas.get(move, 0)
            <= requested
        )
    for shard in range(4):
        net_inflow = sum(
            quota * ((target == shard) - (source == shard))
            for (source, target), quota in quotas.items()
        )
        assert remaining_capacity[shard] == free_capacity[shard] - net_inflow >= 0


def test_communities_are_colocated_when_every_document_is_linked(spark):
    rng = random.Random(9)
    links = [
        (doc_id, doc_id // 10 * 10 + offset)
        for doc_id in range(400)
        for offset in rng.sample(range(10), 4)
    ]
    assignments_df = assign_shards(
        spark.range(400).toDF("doc_id"),
        spark.createDataFrame(links, ["doc_id", "other_id"]),
        4,
        6,
    )
    shards = check_shard_assignments(collect_rows(assignments_df), range(400), 4)
    assert sum(
        shards[doc_id] != shards[other_id] for doc_id, other_id in links
    ) < 0.15 * len(links)


def test_oversized_group_fills_one_shard_and_overflows(spark):
    links_df = spark.range(1, 100).selectExpr("id AS doc_id", "0L AS other_id")
    shards = check_shard_assignments(
        collect_rows(assign_shards(spark.range(300).toDF("doc_id"), links_df, 10)),
        range(300),
        10,
    )
    assert sum(shards[doc_id] == shards[0] for doc_id in range(100)) == 30


def test_edge_case_assignments_are_independent_of_partitioning(spark, odd_docs):
    links_df = equal_text_links(odd_docs)
    assert collect_rows(links_df, "doc_id") == [(1, 0), (5, 4)]
    links_df = links_df.union(
        spark.createDataFrame(
            [(4, 5), (3, 3), (3, None), (3, 999)], links_df.schema.toNullable()
        )
    )
    assignments = collect_rows(assign_shards(odd_docs, links_df, 3), "doc_id")
    shards = check_shard_assignments(assignments, range(len(EDGE_CASE_TEXTS)), 3)
    assert shards[0] == shards[1] and shards[4] == shards[5]
    with session_settings(spark, {"spark.sql.shuffle.partitions": "33"}):
        assert (
            collect_rows(assign_shards(odd_docs.repartition(2), links_df, 3), "doc_id")
            == assignments
        )


def test_handles_empty_input_and_rejects_zero_shards(no_docs):
    links_df = equal_text_links(no_docs)
    assert assign_shards(no_docs, links_df, 40).collect() == []
    with pytest.raises(ValueError, match="shards must be"):
        assign_shards(no_docs, links_df, 0)


def test_job_colocates_duplicate_texts_that_fit_in_one_shard(
    spark, small_data, delivered
):
    actual = collect_rows(queries.document_shards(spark, small_data))
    texts = {row["doc_id"]: (row["text"] or "").encode() for row in delivered}
    expected_metadata = {
        (doc_id, len(text) + 16, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    }
    assert {row[:4] for row in actual} == expected_metadata
    shards = check_shard_assignments(
        [(row[0], row[4], row[5]) for row in actual], texts, 40
    )
    eligible_texts = {
        text
        for text, count in Counter(texts.values()).items()
        if 1 < count <= len(texts) // 40
    }
    colocated = [
        len({shards[doc_id] for doc_id in texts if texts[doc_id] == text}) == 1
        for text in eligible_texts
    ]
    assert sum(colocated) >= 0.8 * len(colocated) > 0
