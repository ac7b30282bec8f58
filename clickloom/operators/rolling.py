"""Rolling window aggregates: counts, sums, moments, min/max and first/last values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    sqrt,
    try_divide,
    try_multiply,
    try_subtract,
    when,
    zeroifnull,
)
from pyspark.sql.types import LongType

from clickloom.functions import moments
from clickloom.functions.clock import MICROS_PER_MINUTE
from clickloom.functions.columns import indicator
from clickloom.operators.definitions import SUM_BASED_AGGREGATORS, RollingAggregate
from clickloom.operators.event_log import EventLog
from clickloom.operators.frames import TrailingMeasure, trailing_aggregates
from clickloom.runtime import Transform

# Integer sums are computed as differences of running totals, which is only safe in exact arithmetic.
_EXACT_DECIMAL_TYPE = "decimal(38,0)"


def rolling_aggregates(
    log: EventLog, keys: Sequence[str], features: Mapping[str, RollingAggregate]
) -> Transform:
    """Return a transform that adds one key set's rolling features; all window sizes and columns share a shuffle."""
    builder = _RollingMeasureBuilder(log)
    has_timestamp = col(log.time).isNotNull()
    feature_exprs = {
        name: when(has_timestamp, builder.result_of(feature))
        for name, feature in features.items()
    }
    add_measures = trailing_aggregates(log, keys, builder.by_name)

    def add_rolling_features(df: DataFrame) -> DataFrame:
        return add_measures(df).withColumns(feature_exprs).drop(*builder.by_name)

    return add_rolling_features


class _RollingMeasureBuilder:
    """Builds feature expressions from trailing aggregates, deduplicating those shared between features."""

    def __init__(self, log: EventLog) -> None:
        self.by_name: dict[str, TrailingMeasure] = {}
        self._names: dict[tuple[str, str | None, int], str] = {}
        self._log = log

    def result_of(self, feature: RollingAggregate) -> Column:
        aggregator = feature.aggregator
        value = self._log.value(feature.column)
        if aggregator not in SUM_BASED_AGGREGATORS:
            return self._need(feature, aggregator, aggregator, value)
        if aggregator != "count" and self._log.is_fractional(feature.column):
            return self._fractional_moment(feature, value)
        count = self._sum(feature, "count", indicator(value.isNotNull()))
        return count if aggregator == "count" else self._moment(feature, value, count)

    def _moment(
        self, feature: RollingAggregate, value: Column, count: Column
    ) -> Column:
        if isinstance(self._log.rows.schema[feature.column].dataType, LongType):
            value = value.cast(_EXACT_DECIMAL_TYPE)
        total = when(count > 0, self._sum(feature, "sum", value))
        if feature.aggregator == "sum":
            return total.cast("long")
        if feature.aggregator == "mean":
            return try_divide(total.cast("double"), count)
        sum_squares = self._sum(
            feature, "squares", value.cast(_EXACT_DECIMAL_TYPE) * value
        )
        variance = when(
            count > 1, _variance(count, total.cast(_EXACT_DECIMAL_TYPE), sum_squares)
        )
        return variance if feature.aggregator == "var" else sqrt(variance)

    def _fractional_moment(self, feature: RollingAggregate, value: Column) -> Column:
        agg_type = "earlier_moments" if feature.strictly_earlier else "moments"
        frame_moments = self._need(
            feature, agg_type, agg_type, moments.from_value(value)
        )
        total = frame_moments["total"]
        variance = moments.variance(frame_moments)
        results = {
            "sum": total,
            "mean": total / frame_moments["count"],
            "var": variance,
            "std": sqrt(variance),
        }
        return results[feature.aggregator]

    def _sum(self, feature: RollingAggregate, statistic: str, value: Column) -> Column:
        total = self._need(feature, statistic, "sum", value)
        if feature.strictly_earlier:
            return total - zeroifnull(
                self._need(feature, statistic, "sum", value, width=1)
            )
        return total

    def _need(
        self,
        feature: RollingAggregate,
        statistic: str,
        agg_type: str,
        value: Column,
        width: int | None = None,
    ) -> Column:
        width = width or feature.minutes * MICROS_PER_MINUTE
        name = self._names.setdefault(
            (statistic, feature.column, width), f"_measure{len(self._names)}"
        )
        self.by_name[name] = TrailingMeasure(agg_type, value, width)
        return col(name)


def _variance(count: Column, total: Column, sum_squares: Column) -> Column:
    """Return the sample variance, subtracting in exact arithmetic to avoid catastrophic cancellation."""
    direct_m2 = (
        try_subtract(try_multiply(sum_squares, count), try_multiply(total, total)).cast(
            "double"
        )
        / count
    )
    # If those products overflow, fall back to centring on the integer part of the mean, which is slower.
    remainder = total % count
    int_mean = ((total - remainder) / count).cast(_EXACT_DECIMAL_TYPE)
    centred_m2 = (sum_squares - int_mean * (total + remainder)).cast("double") - F.pow(
        remainder.cast("double"), 2
    ) / count
    return coalesce(direct_m2, centred_m2) / (count - 1)
