"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
import re
import string
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from clickloom.llm import queries
from clickloom.llm.components import connected_components
from clickloom.llm.jaccard import ShingleJoin
from clickloom.llm.set_trie import SetTrie
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus_df, deterministic_settings
from tests.support import large_table_settings, collect_rows, session_settings


def shingles(text, size):
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def find_similar_pairs(shingle_sets, threshold):
    for (left_id, left), (right_id, right) in itertools.combinations(
        sorted(shingle_sets.items()), 2
    ):
        overlap = len(left & right)
        if overlap and Fraction(overlap, len(left | right)) >= Fraction(str(threshold)):
            yield left_id, right_id, overlap / len(left | right)


def min_id_by_component(ids, edges):
    components = {doc_id: {doc_id} for doc_id in ids}
    for src, dst, *_ in edges:
        components |= dict.fromkeys(merged := components[src] | components[dst], merged)
    return {doc_id: min(component) for doc_id, component in components.items()}


def expected_groups(shingle_sets, threshold):
    component_ids = min_id_by_component(
        shingle_sets, find_similar_pairs(shingle_sets, threshold)
    )
    return sorted(
        (doc_id, len(members), component_ids[doc_id])
        for doc_id, members in shingle_sets.items()
    )


def make_near_duplicates():
    """Generate a large group of near-duplicates and near misses, a chain of edits, and texts sharing only a passage."""
    rng = random.Random(10)

    def generate_words(count):
        return [f"w{rng.randrange(40)}" for _ in range(count)]

    def apply_edits(source, num_edits):
        edited = list(source)
        for _ in range(num_edits):
            index = rng.randrange(len(edited))
            edited[index : index + rng.randrange(2)] = generate_words(rng.randrange(2))
        return edited

    base = generate_words(120)
    passage = generate_words(60)
    edit_chain = itertools.accumulate(
        range(25),
        lambda previous, _: apply_edits(previous, 1),
        initial=generate_words(90),
    )
    texts = [
        *(apply_edits(base, rng.randrange(6)) for _ in range(120)),
        *edit_chain,
        *(base[:end] for end in range(90, 120)),
    ]
    texts += [passage + generate_words(rng.randrange(25)) for _ in range(40)] + [
        generate_words(rng.randrange(3)) for _ in range(30)
    ]
    return [" ".join(text) for text in rng.sample(texts, len(texts))]


@deterministic_settings
@given(
    st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=12),
    st.fractions("1/9", 1, max_denominator=9),
)
def test_trie_search_matches_brute_force(sets, threshold):
    sets = [
        {20 * element + offset for element in members for offset in range(element + 9)}
        for members in sets
    ]
    arrays = [np.array(sorted(members)) for members in sets]
    sizes = np.array(list(map(len, sets)))
    matches = SetTrie(arrays[::2], sizes[::2]).matches(arrays, sizes, threshold)
    actual = [
        (index, *match)
        for index, probes, overlaps in matches
        for match in zip(probes, overlaps)
    ]
    pairs = itertools.product(enumerate(sets[::2]), enumerate(sets))
    assert sorted(actual) == [
        (i, j, len(a & b))
        for (i, a), (j, b) in pairs
        if len(a & b) >= threshold * len(a | b)
    ]


def test_length_bounds_prune_most_of_the_trie():
    sizes = np.arange(1, 99)
    sets = [np.arange(100 * size, 101 * size) for size in sizes]
    trie = SetTrie(sets, sizes)
    assert len(list(trie.matches(sets, sizes, Fraction(9, 10)))) == len(sets)
    assert trie.visits < 0.1 * len(sets) ** 2


@pytest.mark.parametrize(
    ("words", "threshold", "slice_shingles"),
    [(3, 0.9, 4096), (5, 0.8, 1 << 19), (1, 0.95, 8192)],
)
def test_groups_and_pairs_match_brute_force(
    spark, odd_rows, words, threshold, slice_shingles
):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *make_near_duplicates()]))
    docs = make_corpus_df(spark, [*texts.items(), *odd_rows[len(EDGE_CASE_TEXTS) :]])
    shingle_sets = {doc_id: shingles(text, words) for doc_id, text in texts.items()}
    with session_settings(
        spark, large_table_settings(slice_rows=1000) if words == 3 else {}
    ):
        join = ShingleJoin(docs, words, threshold, slice_shingles)
        assert collect_rows(join.groups(), "doc_id") == expected_groups(
            shingle_sets, threshold
        )
    min_id_by_set = {
        frozenset(members): doc_id for doc_id, members in reversed(shingle_sets.items())
    }
    assert sorted(collect_rows(join.pairs())) == list(
        find_similar_pairs(
            {doc_id: shingle_sets[doc_id] for doc_id in min_id_by_set.values()},
            threshold,
        )
    )
    degrees = Counter(
        doc_id
        for edge in find_similar_pairs(shingle_sets, threshold)
        for doc_id in edge[:2]
    )
    assert collect_rows(join.link_counts(), "doc_id") == [
        (doc_id, degrees[doc_id]) for doc_id in shingle_sets
    ]


def test_empty_corpus_returns_no_groups(no_docs):
    assert ShingleJoin(no_docs).groups().collect() == []


def test_connected_components_on_long_path_and_star_graphs(spark):
    path = random.Random(11).sample(range(60), 60)
    edges = [
        *itertools.pairwise(path),
        *((199, leaf) for leaf in range(100, 150)),
        (7, 7),
        (300, 301),
        (301, 300),
    ]
    actual = collect_rows(
        connected_components(spark.createDataFrame(edges, "one long, other long"))
    )
    component_ids = min_id_by_component(set(itertools.chain(*edges)), edges)
    assert sorted(actual) == sorted(
        (doc_id, component_id)
        for doc_id, component_id in component_ids.items()
        if doc_id != component_id
    )


def test_near_duplicate_groups_query_matches_brute_force(spark, small_data, delivered):
    shingle_sets = {row["doc_id"]: shingles(row["text"], 3) for row in delivered}
    assert collect_rows(
        queries.near_duplicate_groups(spark, small_data), "doc_id"
    ) == expected_groups(shingle_sets, 0.9)
