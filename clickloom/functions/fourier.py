"""Vectorized power spectrum spread for Arrow batches of count series.

Spark has no built-in FFT, and a Fourier transform written with array expressions takes quadratic time per series.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from clickloom.functions.batches import SPAN, iter_independent_chunks
from clickloom.runtime import register_module_by_value

register_module_by_value(__name__)

# The standard deviation is multiplied by SPREAD_SCALE, rounded to SPREAD_DECIMALS places, then truncated.
SPREAD_SCALE = 10_000
SPREAD_DECIMALS = 6

_MATRIX_CELLS = 2**20


def spreads_of_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the first row of each contiguous (``bin_no``, ``clicks``) series with a ``spread`` column appended."""
    for chunk in iter_independent_chunks(batches):
        starts = np.flatnonzero(chunk[SPAN].to_numpy() == 1)
        sizes = np.diff(starts, append=chunk.num_rows)
        spreads = compute_spectral_spreads(
            chunk["bin_no"].to_numpy(), chunk["clicks"].to_numpy(), sizes
        )
        yield from chunk.take(starts).append_column("spread", spreads).to_batches()


def compute_spectral_spreads(
    bins: np.ndarray, clicks: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Compute the spread of concatenated series with ``sizes`` entries each, sorted by bin. Gaps are zero-filled.

    Counts are mean-centered and normalized by their peak, so the score is independent of click volume. A periodic
    series concentrates its power in a few frequencies and scores high; a constant series scores 0.
    """
    starts = np.cumsum(sizes) - sizes
    lengths = bins[starts + sizes - 1] - bins[starts] + 1
    spreads = np.zeros(len(sizes), dtype=np.int32)
    for length in np.unique(lengths[lengths > 1]):
        same_length_idx = np.flatnonzero(lengths == length)
        for series_idx in np.array_split(
            same_length_idx, len(same_length_idx) * length // _MATRIX_CELLS + 1
        ):
            row_idx = np.repeat(np.arange(len(series_idx)), sizes[series_idx])
            start_idx = starts[series_idx][row_idx]
            entry_idx = (
                start_idx + np.arange(len(row_idx)) - np.searchsorted(row_idx, row_idx)
            )
            counts = np.zeros((len(series_idx), length))
            counts[row_idx, bins[entry_idx] - bins[start_idx]] = clicks[entry_idx]
            spreads[series_idx] = _compute_row_spreads(counts)
    return pa.array(spreads)


def _compute_row_spreads(counts: np.ndarray) -> np.ndarray:
    centered = counts - counts.mean(axis=1, keepdims=True)
    peak = centered.max(axis=1, keepdims=True)
    power_spectrum = (
        np.abs(np.fft.fft(centered / np.where(peak > 0, peak, 1), norm="forward")) ** 2
    )
    return np.trunc(
        np.round(SPREAD_SCALE * power_spectrum.std(axis=1), SPREAD_DECIMALS)
    )
