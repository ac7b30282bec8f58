"""Column expressions for mergeable statistical moments of doubles.

Moments are stored as a struct of ``count``, ``total``, and the sums of deviations (``offsets``) and squared
deviations (``squares``) from an ``origin``. Using one of the values as the origin avoids catastrophic cancellation
when values are large or nearly equal.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, lit, struct, when

_SUMS = ("count", "total", "offsets", "squares")


def from_value(value: Column) -> Column:
    """Return the moments of a single value, or null if the value is null."""
    value, zero = value.cast("double"), lit(0.0)
    return _build_moments(value, [lit(1).cast("long"), value, zero, zero])


def sum_moments(
    moments: Column, origin: Column, sum_fn: Callable[[Column], Column]
) -> Column:
    """Aggregate moments about a common ``origin``, using ``sum_fn`` to sum over a group or window frame."""
    return struct(
        *(
            sum_fn(term).alias(name)
            for name, term in zip(_SUMS, _shift_origin(moments, origin))
        )
    )


def with_origin(sums: Column, origin: Column) -> Column:
    """Add the ``origin`` field to the result of ``sum_moments``, or return null if there are no values."""
    return _build_moments(
        when(sums["count"] > 0, origin), [sums[name] for name in _SUMS]
    )


def merge_moments(left: Column, right: Column) -> Column:
    """Merge two moments structs, either of which may be null."""
    sums = [
        left[name] + term
        for name, term in zip(_SUMS, _shift_origin(right, left["origin"]))
    ]
    return coalesce(
        when(right.isNotNull(), _build_moments(left["origin"], sums)), left, right
    )


def variance(moments: Column) -> Column:
    """Return the sample variance, or null for fewer than two values."""
    count = moments["count"]
    offsets = moments["offsets"]
    return when(
        count > 1,
        greatest(moments["squares"] - offsets * (offsets / count), lit(0.0))
        / (count - 1),
    )


def _shift_origin(moments: Column, origin: Column) -> list[Column]:
    count = moments["count"]
    offsets = moments["offsets"]
    shift = moments["origin"] - origin
    squares = moments["squares"] + shift * (2 * offsets + count * shift)
    return [count, moments["total"], offsets + count * shift, squares]


def _build_moments(origin: Column, sums: list[Column]) -> Column:
    fields = (term.alias(name) for name, term in zip(_SUMS, sums))
    return when(origin.isNotNull(), struct(origin.alias("origin"), *fields))
