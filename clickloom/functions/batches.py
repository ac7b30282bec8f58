"""Rechunk the Arrow batches of a sorted partition."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from clickloom.runtime import register_module_by_value

register_module_by_value(__name__)

# Number of rows in the window frame ending at the current row. A value of 1 marks the start of a new group.
SPAN = "_span"


def iter_independent_chunks(
    batches: Iterator[pa.RecordBatch], chunk_rows: int = 100_000
) -> Iterator[pa.Table]:
    """Yield tables of roughly ``chunk_rows`` rows without splitting a window frame across chunks."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        group_starts = np.flatnonzero(batch[SPAN].to_numpy() == 1)
        if buffered_rows >= chunk_rows and len(group_starts):
            yield pa.Table.from_batches([*buffer, batch.slice(0, group_starts[0])])
            batch = batch.slice(group_starts[0])
            buffer = []
            buffered_rows = 0
        buffer.append(batch)
        buffered_rows += batch.num_rows
    if buffered_rows:
        yield pa.Table.from_batches(buffer)
