"""Downsample counts with binomial thinning."""

from __future__ import annotations

import numpy as np

from clickloom.runtime import register_module_by_value

register_module_by_value(__name__)

# Inverse CDF sampling takes one iteration per occurrence of the less likely outcome, so it only suits small means.
_MAX_INVERSION_MEAN = 30
_ROWS_PER_LARGE_COUNT = 200


def thin_counts(
    counts: np.ndarray, fraction: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample Binomial(count, ``fraction``) for each count. The common case, a count of 1, needs only a comparison."""
    thinned = np.zeros_like(counts)
    minority_prob = min(fraction, 1 - fraction)
    is_positive = counts > 0
    counts = counts[is_positive]
    multi_trial_idx = np.flatnonzero(counts > 1)
    is_large = counts[multi_trial_idx] * minority_prob > _MAX_INVERSION_MEAN
    small_idx = multi_trial_idx[~is_large]
    large_idx = multi_trial_idx[is_large].tolist()
    if len(large_idx) * _ROWS_PER_LARGE_COUNT > len(counts):
        thinned[is_positive] = rng.binomial(counts.astype(np.int64), fraction)
        return thinned

    uniforms = np.zeros(len(counts))
    large_samples = []
    start = 0
    for row in large_idx:
        rng.random(out=uniforms[start:row])
        large_samples.append(rng.binomial(int(counts[row]), fraction))
        start = row + 1
    rng.random(out=uniforms[start:])
    samples = (uniforms > 1 - minority_prob).astype(counts.dtype)
    samples[small_idx] = _invert_binomial_cdf(
        counts[small_idx], minority_prob, uniforms[small_idx]
    )
    samples = samples if fraction <= 0.5 else counts - samples
    samples[large_idx] = large_samples
    thinned[is_positive] = samples
    return thinned


def _invert_binomial_cdf(
    counts: np.ndarray, success_prob: float, uniforms: np.ndarray
) -> np.ndarray:
    """For each count, return the smallest number of successes whose binomial CDF is at least its uniform draw."""
    trials = np.arange(int(counts.max(initial=0)) + 1)
    counts = counts.astype(np.intp)
    successes = np.zeros(len(counts), np.intp)
    row_idx = np.arange(len(counts))
    cdf = pmf = (1 - success_prob) ** trials
    for k in range(1, len(trials)):
        active_idx = np.flatnonzero(
            uniforms > np.where(trials < k, 1, cdf).take(counts)
        )
        if not len(active_idx):
            break
        row_idx = row_idx.take(active_idx)
        counts = counts.take(active_idx)
        uniforms = uniforms.take(active_idx)
        successes[row_idx] = k
        pmf = pmf * (trials - k + 1) * (success_prob / (k * (1 - success_prob)))
        cdf = cdf + pmf
    return successes
