"""Declarative feature definitions, independent of how they are computed.

For all feature types, null is a regular grouping key value, events are ordered by time and then id, and
aggregates ignore null values.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import Column, DataFrame

AGGREGATORS = (
    "count",
    "sum",
    "mean",
    "min",
    "max",
    "std",
    "var",
    "median",
    "nunique",
    "first",
    "last",
)
SUM_BASED_AGGREGATORS = ("count", "sum", "mean", "std", "var")


@dataclass(frozen=True)
class Reducer:
    """A decomposable user-defined aggregate, which never needs a whole group or window frame in one task.

    ``terms(value, count)`` returns the contributions of a distinct value that occurs ``count`` times.
    Each term is summed over the distinct values, and ``finish`` turns those sums (0 if there are no
    values) into the result. Entropy, concentration, any moment and distinct counts all have this form.
    """

    name: str
    terms: Callable[[Column, Column], Sequence[Column]] = field(repr=False)
    finish: Callable[..., Column] = field(repr=False)

    def __str__(self) -> str:
        return self.name


@dataclass(frozen=True)
class PythonReducer:
    """An arbitrary user-defined aggregate evaluated in Python, such as a mode or a trimmed mean.

    ``function(values, counts)`` receives NumPy arrays of the distinct values in a group or window frame, ascending,
    and their counts, and returns a number. It is never called on empty input. It runs once per
    group or per event, so it is much slower than a ``Reducer`` and best suited to low-cardinality columns.
    """

    name: str
    function: Callable[[np.ndarray, np.ndarray], float] = field(repr=False)

    def __str__(self) -> str:
        return self.name


Aggregator = str | Reducer | PythonReducer


@dataclass(frozen=True)
class Feature:
    """Base class for features: one value per event, derived from the events that share its ``keys``."""

    keys: str | Sequence[str]

    def __post_init__(self) -> None:
        keys = (
            (self.keys,)
            if isinstance(self.keys, str)
            else tuple(dict.fromkeys(self.keys))
        )
        object.__setattr__(self, "keys", keys)
        _require(bool(keys), "a feature needs at least one key")

    @property
    def default_name(self) -> str:
        """A descriptive name, used when the caller does not provide one."""
        return f"{self._describe()}_by_{'_'.join(self.keys)}"

    @property
    def inputs(self) -> tuple[str, ...]:
        """The feature's input columns, excluding the time and id columns."""
        column = getattr(self, "column", None)
        return (*self.keys, column) if column else self.keys

    def reading(self, columns: Mapping[str, str]) -> Feature:
        """Return a copy of the feature with its input columns renamed according to ``columns``."""
        overrides = (
            {"column": columns[self.column]} if getattr(self, "column", None) else {}
        )
        return replace(self, keys=[columns[key] for key in self.keys], **overrides)

    def _describe(self) -> str:
        raise NotImplementedError


@dataclass(frozen=True)
class GroupAggregate(Feature):
    """An aggregate of ``column`` over the event's entire group; defaults to the group's row count."""

    aggregator: Aggregator = "count"
    column: str | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        _check_aggregate(self.aggregator, self.column, AGGREGATORS)

    def _describe(self) -> str:
        return _join_words(self.aggregator, self.column)


@dataclass(frozen=True)
class RollingAggregate(Feature):
    """An aggregate over a trailing window: events less than ``minutes`` older, up to and including the current one.

    Later events with the same timestamp are outside the frame; events with a null timestamp get null. In addition
    to the standard aggregators, ``rank`` counts the frame's values that are less than or equal to the current value.
    ``strictly_earlier`` excludes all events at the current timestamp, which prevents leakage when aggregating a label.
    """

    minutes: int
    aggregator: Aggregator = "count"
    column: str | None = None
    strictly_earlier: bool = False

    def __post_init__(self) -> None:
        super().__post_init__()
        _require(self.minutes >= 1, "a frame must be at least a minute long")
        _check_aggregate(self.aggregator, self.column, (*AGGREGATORS, "rank"))
        _require(
            not self.strictly_earlier or self.aggregator in SUM_BASED_AGGREGATORS,
            f"strictly_earlier works only with {', '.join(SUM_BASED_AGGREGATORS)}",
        )

    def _describe(self) -> str:
        earlier = "earlier" if self.strictly_earlier else None
        return _join_words(f"{self.minutes}T", earlier, self.column, self.aggregator)


@dataclass(frozen=True)
class ClickGap(Feature):
    """Whole seconds between an event and its neighbour at offset ``shift`` (positive: lag, negative: lead).

    The encoded value is the neighbour's time minus the event's time, in seconds, plus 10, or 0 without a neighbour.
    The unencoded value is the elapsed seconds, or null without a neighbour. Events with a null timestamp are
    never used as neighbours and get null.
    """

    shift: int = -1
    encoded: bool = True

    def __post_init__(self) -> None:
        super().__post_init__()
        _require(self.shift != 0, "a gap needs a non-zero shift")

    def _describe(self) -> str:
        direction = "next" if self.shift < 0 else "previous"
        offset = abs(self.shift) if abs(self.shift) > 1 else None
        return _join_words(
            direction, offset, "click", None if self.encoded else "seconds"
        )


@dataclass(frozen=True)
class SpectralSpread(Feature):
    """The periodicity of a key's events within the current event's epoch-aligned bucket of ``minutes``."""

    minutes: int = 10

    def __post_init__(self) -> None:
        super().__post_init__()
        _require(self.minutes >= 1, "a bucket must be at least a minute long")

    def _describe(self) -> str:
        return f"{self.minutes}Min_fourrier"


@dataclass(frozen=True)
class CustomFeature(Feature):
    """A user-defined feature.

    ``generate(log, keys, **arguments)`` returns the log's id columns and one value column, with
    exactly one row per event.
    """

    kind: str
    generate: Callable[..., DataFrame] = field(repr=False)
    arguments: Mapping[str, object] = field(default_factory=dict)

    @property
    def column(self) -> str | None:
        """The value column named by the ``aggregated`` argument, if any."""
        return self.arguments.get("aggregated")

    def reading(self, columns: Mapping[str, str]) -> Feature:
        overrides = {"aggregated": columns[self.column]} if self.column else {}
        return replace(
            self,
            keys=[columns[key] for key in self.keys],
            arguments={**self.arguments, **overrides},
        )

    def _describe(self) -> str:
        return _join_words(self.kind, *self.arguments.values())


def _check_aggregate(
    aggregator: Aggregator, column: str | None, supported: Sequence[str]
) -> None:
    is_user_defined = isinstance(aggregator, (Reducer, PythonReducer))
    _require(
        is_user_defined or aggregator in supported, f"unknown aggregator {aggregator!r}"
    )
    _require(
        column is not None or aggregator == "count", f"{aggregator} needs a column"
    )


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


def _join_words(*words: object) -> str:
    return "_".join(str(word) for word in words if word is not None)
