"""Executor-side conversions between Arrow batches and flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Token ids are passed between operators as a binary column of packed values with this dtype.
TOKEN_ID = np.dtype("<u4")


class RaggedArray(NamedTuple):
    """Variable-length rows: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``, and ``bounds[0]`` is 0."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, dtype: np.dtype = np.dtype(np.uint8)) -> RaggedArray:
        """Create a view of a string or binary column. The column must not contain nulls."""
        is_large_type = pa.types.is_large_string(
            column.type
        ) or pa.types.is_large_binary(column.type)
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(
            offsets,
            np.int64 if is_large_type else np.int32,
            column.offset + len(column) + 1,
        )
        bounds = bounds[column.offset :].astype(np.int64)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        return cls(values.view(dtype), (bounds - bounds[0]) // dtype.itemsize)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def part(self, start: int, stop: int) -> RaggedArray:
        """Return a view of the rows in ``[start, stop)``."""
        bounds = self.bounds[start : stop + 1]
        return RaggedArray(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])

    def expand(self, lookup: RaggedArray) -> RaggedArray:
        """Replace each value with the row of ``lookup`` at that index."""
        gathered = RaggedArray.of(
            lookup.to_binary().take(self.values), lookup.values.dtype
        )
        return RaggedArray(gathered.values, gathered.bounds[self.bounds])

    def totals(self, lookup: np.ndarray) -> np.ndarray:
        """Return the sum of ``lookup[value]`` over each row's values. ``lookup`` must contain integers."""
        return np.diff(lengths_to_bounds(lookup[self.values])[self.bounds])

    def to_binary(self) -> pa.Array:
        """Return the rows' bytes as a binary column."""
        offsets = pa.array(self.bounds * self.values.itemsize).cast(pa.int32())
        buffers = [
            None,
            offsets.buffers()[1],
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.bounds) - 1, buffers)


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading 0."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def row_ranges(
    bounds: np.ndarray, max_values: int, max_rows: int = 1 << 31
) -> Iterator[tuple[int, int]]:
    """Split the rows into ``[start, stop)`` ranges within both limits. An oversized row gets its own range."""
    start = 0
    while start < len(bounds) - 1:
        max_stop = int(np.searchsorted(bounds, bounds[start] + max_values, "right")) - 1
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield start, stop
        start = stop


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str,
    max_bytes: int,
    max_rows: int = 1 << 31,
) -> Iterator[pa.RecordBatch]:
    """Slice batches by the byte size of a string or binary column to limit task memory usage."""
    for batch in batches:
        if batch.num_rows:
            for start, stop in row_ranges(
                RaggedArray.of(batch[column]).bounds, max_bytes, max_rows
            ):
                yield batch.slice(start, stop - start)


def iter_key_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Yield a (key, batch iterator) pair for each group in a partition sorted by numeric ``keys``."""

    def iter_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
            bounds = np.unique(
                np.concatenate([run_bounds(column) for column in columns])
            )
            for start, stop in pairwise(bounds.tolist()):
                yield tuple(column[start] for column in columns), batch.slice(
                    start, stop - start
                )

    for key, group in groupby(iter_slices(), itemgetter(0)):
        yield key, map(itemgetter(1), group)
