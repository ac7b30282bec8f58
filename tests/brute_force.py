"""Brute-force reference implementations of the features and search rules, evaluated one row or subset at a time."""

from __future__ import annotations

import cmath
import itertools
import math
import statistics
from collections import Counter, defaultdict
from datetime import timedelta

from clickloom import ClickGap, GroupAggregate, RollingAggregate, SpectralSpread


def _entropy(values):
    return -sum(
        count / len(values) * math.log2(count / len(values))
        for count in Counter(values).values()
    )


# Aggregator name -> (function, minimum number of values for a non-null result).
AGGREGATES = {
    "count": (len, 0),
    "nunique": (lambda values: len(set(values)), 0),
    "sum": (sum, 1),
    "mean": (statistics.fmean, 1),
    "min": (min, 1),
    "max": (max, 1),
    "median": (statistics.median, 1),
    "first": (lambda values: values[0], 1),
    "last": (lambda values: values[-1], 1),
    "mode": (lambda values: min(statistics.multimode(values)), 1),
    "entropy": (_entropy, 1),
    "std": (statistics.stdev, 2),
    "var": (statistics.variance, 2),
}


def compute_feature_values(rows, feature, row_id="log_pos"):
    """Compute one feature over a list of row dictionaries and return ``{row id: value}``."""
    groups = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: (
            row["click_time"] is None,
            row["click_time"] or 0,
            row[row_id],
        ),
    ):
        groups[tuple(row[key] for key in feature.keys)].append(row)
    return {
        row[row_id]: _value(feature, group, index)
        for group in groups.values()
        for index, row in enumerate(group)
    }


def spread(counts):
    """Compute the spectral spread of a series using a naive discrete Fourier transform."""
    size = len(counts)
    centred = [count - sum(counts) / size for count in counts]
    scaled = [value / max(centred) if max(centred) > 0 else value for value in centred]
    coefficients = (
        sum(a * cmath.exp(-2j * math.pi * k * j / size) for j, a in enumerate(scaled))
        for k in range(size)
    )
    return int(
        round(
            10_000
            * statistics.pstdev(
                abs(coefficient / size) ** 2 for coefficient in coefficients
            ),
            6,
        )
    )


def _value(feature, group, index):
    row = group[index]
    if isinstance(feature, GroupAggregate):
        return _aggregate(feature, group, row)
    if row["click_time"] is None:
        return None
    timestamped_rows = [other for other in group if other["click_time"] is not None]
    if isinstance(feature, RollingAggregate):
        window_start = row["click_time"] - timedelta(minutes=feature.minutes)
        window_rows = [
            other
            for other in timestamped_rows[: index + 1]
            if other["click_time"] > window_start
        ]
        if feature.strictly_earlier:
            window_rows = [
                other
                for other in window_rows
                if other["click_time"] < row["click_time"]
            ]
        return _aggregate(feature, window_rows, row)
    if isinstance(feature, ClickGap):
        if not 0 <= index - feature.shift < len(timestamped_rows):
            return 0 if feature.encoded else None
        gap_seconds = _seconds(timestamped_rows[index - feature.shift]) - _seconds(row)
        return gap_seconds + 10 if feature.encoded else abs(gap_seconds)
    assert isinstance(feature, SpectralSpread)
    bucket_seconds = 60 * feature.minutes
    bin_counts = Counter(
        _seconds(other) // 20
        for other in timestamped_rows
        if _seconds(other) // bucket_seconds == _seconds(row) // bucket_seconds
    )
    return spread(
        [bin_counts[bin_no] for bin_no in range(min(bin_counts), max(bin_counts) + 1)]
    )


def _aggregate(feature, rows, current_row):
    values = [
        value
        for row in rows
        if _is_present(value := row[feature.column] if feature.column else 1)
    ]
    if feature.aggregator == "rank":
        return (
            sum(value <= current_row[feature.column] for value in values)
            if _is_present(current_row[feature.column])
            else None
        )
    agg_func, min_count = AGGREGATES[str(feature.aggregator)]
    return agg_func(values) if len(values) >= min_count else None


def _is_present(value):
    return value is not None and not math.isnan(value)


def _seconds(row):
    return math.floor(row["click_time"].timestamp())


class SearchSpace:
    """Enumerates all feature subsets of a search. ``scores`` maps evaluated subsets to scores (higher is better)."""

    def __init__(self, features, scores):
        self.merits = scores
        sizes = range(1, len(features) + 1)
        subsets = (
            frozenset(names)
            for size in sizes
            for names in itertools.combinations(features, size)
        )
        dominated_sets = [
            superset
            for superset in scores
            if any(
                subset < superset and scores[subset] > scores[superset]
                for subset in scores
            )
        ]
        self.survivors = {
            subset
            for subset in subsets
            if not any(dominated <= subset for dominated in dominated_sets)
        }
        self.scored_survivors = self.survivors & scores.keys()

    def leaves(self, subsets=None):
        subsets = self.survivors if subsets is None else subsets
        return {
            subset
            for subset in subsets & self.merits.keys()
            if not any(subset < other for other in subsets)
        }

    def candidates(self):
        unscored = self.survivors - self.merits.keys()
        return {
            s
            for s in unscored
            if len(s) == 1 or all(s - {name} in self.merits for name in s)
        }

    def pruned(self, threshold):
        remaining = set(self.survivors)
        while below_threshold := {
            leaf for leaf in self.leaves(remaining) if self.merits[leaf] < threshold
        }:
            remaining -= below_threshold
        return remaining
