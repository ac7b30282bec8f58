"""Balanced sharding that co-locates linked documents (Ugander and Backstrom, "Balanced label propagation", 2013).

Linked documents are initially assigned round-robin. In each round they propose a move to the shard that holds most
of their neighbours, and quotas limit how many moves are applied. Unlinked documents then fill the remaining capacity.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from clickloom.llm.tables import deduplicate_texts, add_row_numbers
from clickloom.runtime import materialize, passing_scratch

# Bounds the move counts collected to compute quotas, as there is one count per pair of shards.
MAX_SHARDS = 1024

_log = logging.getLogger(__name__)


def equal_text_links(docs: DataFrame) -> DataFrame:
    """Link each duplicate's ``doc_id`` to ``other_id``, the smallest id with the same text. Null counts as empty."""
    digests = materialize(
        deduplicate_texts(docs).select(
            "doc_id", unhex(sha2("text", 256)).alias("digest")
        )
    )
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("other_id"), count("*").alias("copies")
    )
    duplicates = materialize(groups.filter(col("copies") > 1))
    return (
        digests.join(duplicates, "digest")
        .filter(col("doc_id") != col("other_id"))
        .select("doc_id", "other_id")
    )


def assign_shards(
    docs: DataFrame, links: DataFrame, shards: int, rounds: int = 12
) -> DataFrame:
    """Return ``doc_id``, ``shard`` (zero-based) and ``slot`` (consecutive from 0 within each shard, in hash order).

    Shard sizes differ by at most one document, so a linked group larger than a shard is split. ``links`` holds
    undirected ``doc_id`` and ``other_id`` pairs; duplicates, self-loops and links to unknown documents are ignored.
    Only the ids of ``docs`` are read, and each distinct non-null id gets one row. Propagation stops on convergence
    or after ``rounds`` rounds. The result does not depend on how the input is partitioned.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"shards must be from 1 to {MAX_SHARDS}")
    with passing_scratch(docs.sparkSession) as materialize_result:
        ids = materialize(
            docs.select(col("doc_id").cast("long").alias("doc_id")).dropna().distinct()
        )
        base_size, extra = divmod(ids.count(), shards)
        edges = _build_symmetric_edges(links, ids)
        linked = materialize(edges.groupBy("doc_id").agg(count("*").alias("degree")))
        linked_size, linked_extra = divmod(linked.count(), shards)
        capacity = [
            base_size + (shard < extra) - linked_size - (shard < linked_extra)
            for shard in range(shards)
        ]
        labels = add_row_numbers(linked, "turn", [], ["doc_id"])
        labels = materialize(
            labels.select(
                "doc_id", "degree", (col("turn") % shards).cast("int").alias("shard")
            )
        )
        labels, capacity = _propagate_labels(edges, labels, capacity, rounds)

        unlinked = add_row_numbers(
            ids.join(linked, "doc_id", "left_anti"), "turn", [], ["doc_id"]
        )
        fill_shard = size(
            F.filter(lit(list(accumulate(capacity))), lambda end: end <= col("turn"))
        )
        assignments = materialize_result(
            labels.select("doc_id", "shard").union(
                unlinked.select("doc_id", fill_shard)
            )
        )
    return add_row_numbers(assignments, "slot", ["shard"], ["doc_id"])


def compute_move_quotas(
    demand: Mapping[tuple[int, int], int], capacity: Sequence[int]
) -> tuple[dict[tuple[int, int], int], list[int]]:
    """Return the move quota for each (source, target) pair of shards, and each shard's remaining capacity.

    Opposite moves cancel out and are always granted. The rest use spare capacity, including any freed by other moves.
    """
    capacity = list(capacity)
    quotas = Counter(
        {
            move: min(requested, demand.get(move[::-1], 0))
            for move, requested in demand.items()
        }
    )
    pending = sorted(demand)
    for _ in capacity:
        previous_total = quotas.total()
        for source, target in pending:
            increment = min(
                demand[source, target] - quotas[source, target], capacity[target]
            )
            quotas[source, target] += increment
            capacity[source] += increment
            capacity[target] -= increment
        pending = [move for move in pending if quotas[move] < demand[move]]
        if quotas.total() == previous_total:
            break
    return dict(+quotas), capacity


def _build_symmetric_edges(links: DataFrame, ids: DataFrame) -> DataFrame:
    """Return deduplicated edges in both directions, excluding self-loops and unknown ids."""
    endpoints = col("doc_id").cast("long"), col("other_id").cast("long")
    valid_links = (
        links.select(*endpoints)
        .toDF("doc_id", "other_id")
        .filter(endpoints[0] != endpoints[1])
    )
    valid_links = valid_links.join(ids, "doc_id", "left_semi").join(
        ids.toDF("other_id"), "other_id", "left_semi"
    )
    directions = (
        struct(src.alias("doc_id"), dst.alias("other_id"))
        for src, dst in (endpoints, endpoints[::-1])
    )
    return materialize(valid_links.select(inline(array(*directions))).distinct())


def _propagate_labels(
    edges: DataFrame, labels: DataFrame, capacity: list[int], rounds: int
) -> tuple[DataFrame, list[int]]:
    """Run label propagation and return the linked documents' shard labels and each shard's remaining capacity.

    Neighbours moving towards each other in the same round would just swap shards. To avoid this, rounds alternate
    between moves to shards with and without a higher-ranked neighbour. Proposals are reused until a move is applied.
    """
    idle_rounds = 0
    for round_no in range(rounds):
        if not idle_rounds:
            proposals = materialize(_propose_moves(edges, labels))
            move_counts = (
                proposals.groupBy("to_senior", "shard", "target").count().collect()
            )
        to_higher_rank = round_no % 2 == 0
        demand = {
            (row.shard, row.target): row["count"]
            for row in move_counts
            if row.to_senior == to_higher_rank
        }
        quotas, capacity = compute_move_quotas(demand, capacity)
        _log.info(
            "round %d: %d of %d moves granted",
            round_no,
            sum(quotas.values()),
            sum(demand.values()),
        )
        if quotas:
            labels = materialize(
                _apply_moves(
                    labels, proposals.filter(col("to_senior") == to_higher_rank), quotas
                )
            )
        idle_rounds = 0 if quotas else idle_rounds + 1
        if idle_rounds == 2:
            break
    return labels, capacity


def _propose_moves(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents whose move to a ``target`` shard would reduce the edge cut, with the reduction as ``gain``.

    Each document proposes at most two moves: to the best shard with a higher-ranked neighbour (``to_senior``) and to
    the best shard without one. Documents are ranked by highest degree, then smallest id.
    """
    rank = struct(col("degree"), bitwise_not("doc_id").alias("age"))
    neighbours = labels.select("doc_id", "shard", rank).toDF(
        "other_id", "target", "seniority"
    )
    scores = edges.join(neighbours, "other_id").groupBy("doc_id", "target")
    scores = scores.agg(
        count("*").alias("pull"), F.max("seniority").alias("most_senior")
    ).join(labels, "doc_id")
    is_current = col("target") == col("shard")
    to_higher_rank = col("most_senior") > rank
    move = struct("pull", "most_senior", "target", to_higher_rank.alias("to_senior"))
    candidates = scores.groupBy("doc_id", "shard").agg(
        array(
            *(
                F.max(when(~is_current & cond, move))
                for cond in (to_higher_rank, ~to_higher_rank)
            )
        ).alias("offers"),
        F.max(when(is_current, col("pull")).otherwise(0)).alias("held"),
    )
    gain = col("best.pull") - col("held")
    proposals = candidates.withColumn("best", explode("offers")).filter(gain > 0)
    return proposals.select(
        "doc_id", "shard", "best.target", "best.to_senior", gain.alias("gain")
    )


def _apply_moves(
    labels: DataFrame, proposals: DataFrame, quotas: Mapping[tuple[int, int], int]
) -> DataFrame:
    """Apply the highest-gain proposals for each pair of shards, up to that pair's quota."""
    table = pa.table(
        [*zip(*quotas), list(quotas.values())], ["shard", "target", "quota"]
    )
    limits = broadcast(
        labels.sparkSession.createDataFrame(table, "shard int, target int, quota long")
    )
    ranked = add_row_numbers(
        proposals, "place", ["shard", "target"], ["doc_id"], highest_first=["gain"]
    )
    granted = ranked.join(limits, ["shard", "target"]).filter(
        col("place") < col("quota")
    )
    with_targets = labels.join(granted.select("doc_id", "target"), "doc_id", "left")
    return with_targets.select(
        "doc_id", "degree", coalesce("target", "shard").alias("shard")
    )
