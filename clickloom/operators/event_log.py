"""The event log that every feature operator takes as input."""

from __future__ import annotations

import threading
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.types import BooleanType, FractionalType, TimestampType

from clickloom.functions.columns import named, nan_to_null
from clickloom.operators.slices import SlicePlan, plan_slices
from clickloom.schema import TIME


class EventLog:
    """Timestamped rows with a unique, non-null id that also breaks ties between equal timestamps.

    Operators scan ``rows`` more than once, so it should be a stored table or a cheap view of one.
    By passing ``whole_keys``, the caller guarantees that each group of those columns fits in a single task, and that
    the DataFrame to which features are added is partitioned by them.
    """

    def __init__(
        self,
        rows: DataFrame,
        ids: str | Sequence[str],
        time: str = TIME,
        row_count: int | None = None,
        whole_keys: Sequence[str] = (),
    ) -> None:
        if not isinstance(rows.schema[time].dataType, TimestampType):
            raise ValueError(
                f"{time} must be a timestamp, that is an instant and not text or a local time"
            )
        self.rows = rows
        self.ids = (ids,) if isinstance(ids, str) else tuple(ids)
        self.time = time
        self._row_count = row_count
        self._whole_keys = set(whole_keys)
        self._lock = threading.Lock()

    @property
    def row_count(self) -> int:
        """The number of rows, computed on first access and cached."""
        with self._lock:
            if self._row_count is None:
                self._row_count = self.rows.count()
            return self._row_count

    @property
    def micros(self) -> Column:
        """The event time in epoch microseconds."""
        return unix_micros(self.time)

    @property
    def order(self) -> list[Column]:
        """The sort columns that totally order the events: time, then id."""
        return [self.micros, *map(col, self.ids)]

    def keeps_whole(self, keys: Sequence[str]) -> bool:
        """Return whether each group of ``keys`` is already known to be co-located in a single partition."""
        return bool(self._whole_keys) and self._whole_keys.issubset(keys)

    def slices(
        self,
        keys: Sequence[str],
        order: Sequence[Column],
        echoes: Sequence[Sequence[Column]] = (),
        stretch: int = 1,
    ) -> SlicePlan:
        """Plan how to split the skewed groups of ``keys`` into slices; see ``plan_slices``."""
        if self.keeps_whole(keys):
            return SlicePlan(tuple(keys))
        return plan_slices(
            self.rows, keys, order, self.row_count, echoes=echoes, stretch=stretch
        )

    def is_fractional(self, column: str) -> bool:
        """Return whether a column has a floating-point or decimal type."""
        return isinstance(self.rows.schema[column].dataType, FractionalType)

    def value(self, column: str | None) -> Column:
        """Normalize a column for aggregation: booleans become 0 or 1, NaN becomes null, and ``None`` yields 1."""
        if column is None:
            return lit(1)
        if isinstance(self.rows.schema[column].dataType, BooleanType):
            return named(column).cast("int")
        return (
            nan_to_null(named(column)) if self.is_fractional(column) else named(column)
        )

    def with_columns(self, columns: dict[str, Column]) -> EventLog:
        """Return a new log of the same events with the given row-level columns added."""
        return EventLog(
            self.rows.withColumns(columns), self.ids, self.time, self._row_count
        )
