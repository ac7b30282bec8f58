"""Properties of the small NumPy and Python helpers that run inside tasks."""

import itertools
import random
import statistics

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.functions import range_order
from clickloom.functions.batches import SPAN, iter_independent_chunks
from clickloom.functions.fourier import compute_spectral_spreads
from clickloom.functions.subset_counting import SubsetCounter
from tests import brute_force

deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def compute_spreads(series):
    clicks = np.concatenate(series)
    return compute_spectral_spreads(
        np.arange(len(clicks)), clicks, np.array(list(map(len, series)))
    ).to_pylist()


def surviving_counts(width, ruled_out):
    """Count after every set, and check that taking all sets at once ends the same."""
    stepwise = SubsetCounter(width)
    at_once = SubsetCounter(width)
    counts = list(
        itertools.accumulate(
            (-stepwise.rule_out(members) for members in ruled_out), initial=2**width - 1
        )
    )
    at_once.rule_out(*ruled_out)
    assert at_once.count == stepwise.count
    return counts


@deterministic_settings
@given(
    st.lists(
        st.tuples(st.integers(-9, 9), st.integers(0, 3), st.integers(0, 40)),
        min_size=1,
        max_size=40,
    )
)
def test_range_statistics_equal_those_of_the_expanded_ranges(rows):
    values, weights, reach = map(np.array, zip(*rows))
    start = np.maximum(np.arange(len(rows)) - reach, 0)
    ranges = [
        np.repeat(values[a : b + 1], weights[a : b + 1]) for b, a in enumerate(start)
    ]
    medians = [statistics.median(held) if len(held) else None for held in ranges]
    below = [sum(held < own) for held, own in zip(ranges, values)]
    at_most = [sum(held <= own) for held, own in zip(ranges, values)]
    assert range_order.median(values, weights, start).to_pylist() == medians
    assert range_order.count_below(values, weights, start).to_pylist() == below
    assert range_order.count_at_most(values, weights, start).to_pylist() == at_most


@deterministic_settings
@given(st.lists(st.integers(1, 9)), st.integers(1, 7))
def test_chunks_keep_every_row_and_split_no_span(run_lengths, batch_rows):
    spans = [place + 1 for length in run_lengths for place in range(length)]
    batches = pa.table({SPAN: pa.array(spans, pa.int64())}).to_batches(batch_rows)
    chunks = [
        chunk[SPAN].to_pylist()
        for chunk in iter_independent_chunks(iter(batches), chunk_rows=5)
    ]
    assert list(itertools.chain(*chunks)) == spans
    assert all(chunk[0] == 1 for chunk in chunks)


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ([1], 0),
        ([1, 1], 0),
        ([2, 1], 5000),
        ([3, 0, 0, 2], 1277),
        ([2, 1, 2, 1], 4330),
        ([2, 2, 1, 1], 2500),
    ],
)
def test_known_spreads(counts, expected):
    assert compute_spreads([counts]) == [expected]


@deterministic_settings
@given(
    st.lists(
        st.lists(st.integers(0, 10**6), min_size=1, max_size=30), min_size=1, max_size=8
    )
)
def test_spreads_equal_a_direct_transform(series):
    assert compute_spreads(series) == [brute_force.spread(counts) for counts in series]


@deterministic_settings
@given(st.lists(st.frozensets(st.integers(0, 6), min_size=1), max_size=12))
def test_surviving_counts_equal_enumeration(ruled_out):
    subsets = [
        set(members)
        for size in range(1, 8)
        for members in itertools.combinations(range(7), size)
    ]
    expected = [
        sum(
            not any(loser <= subset for loser in ruled_out[:known])
            for subset in subsets
        )
        for known in range(len(ruled_out) + 1)
    ]
    assert surviving_counts(7, ruled_out) == expected


def test_surviving_counts_of_a_space_too_large_to_list():
    disjoint_pairs = [(position, position + 1) for position in range(0, 80, 2)]
    assert surviving_counts(100, disjoint_pairs)[-1] == 3**40 * 2**20 - 1


def test_sixty_features_with_a_tenth_of_their_pairs_ruled_out():
    pairs = random.Random(1).sample(list(itertools.combinations(range(60), 2)), 177)
    at_once = SubsetCounter(60)
    last_ones_singly = SubsetCounter(60)
    at_once.rule_out(*pairs)
    for sets in (pairs[3:], *([pair] for pair in pairs[:3])):
        last_ones_singly.rule_out(*sets)
    assert 60 < at_once.count == last_ones_singly.count < 2**40
