"""Aggregates over an event's whole group.

Groups are reduced with map-side combining and the result is joined back, so hot-key rows cost no more
than any other rows. Groups that are already co-located are aggregated with window functions instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    dense_rank,
    isnull,
    max_by,
    min_by,
    stddev_samp,
    struct,
    var_samp,
    when,
    zeroifnull,
)

from clickloom.operators.definitions import GroupAggregate
from clickloom.operators.event_log import EventLog
from clickloom.operators.joins import lookup
from clickloom.operators.running import (
    UNBOUNDED_FRAME,
    RunningAggregate,
    prepare_running_aggregates,
)
from clickloom.runtime import Transform

_BUILTIN_AGGREGATES = {
    "count": count,
    "sum": F.sum,
    "mean": avg,
    "min": F.min,
    "max": F.max,
    "std": stddev_samp,
    "var": var_samp,
    "nunique": count_distinct,
    "first": min_by,
    "last": max_by,
}


def group_aggregates(
    log: EventLog, keys: Sequence[str], features: Mapping[str, GroupAggregate]
) -> Transform:
    """Build a transform that adds any number of built-in aggregates, other than the median, in one pass."""
    if log.keeps_whole(keys):
        window_cols = {
            name: _aggregate(log, feature, Window.partitionBy(*keys))
            for name, feature in features.items()
        }
        return lambda df: df.withColumns(window_cols)
    agg_exprs = (
        _aggregate(log, feature).alias(name) for name, feature in features.items()
    )
    return join_back(log, log.rows.groupBy(*keys).agg(*agg_exprs), keys)


def group_median(log: EventLog, name: str, feature: GroupAggregate) -> Transform:
    """Build a transform that adds the exact median, using cumulative value counts instead of collecting values."""
    keys = feature.keys
    value = log.value(feature.column)
    counts_df = value_counts(log, keys, feature.column).filter(
        col("_value").isNotNull()
    )
    add_cumulative_counts = prepare_running_aggregates(
        counts_df,
        keys,
        [col("_value")],
        {
            "_through": RunningAggregate("sum", col("_count")),
            "_total": RunningAggregate("sum", col("_count"), UNBOUNDED_FRAME),
        },
        log.slices(keys, [value]),
    )
    midpoint = col("_total") / 2
    middle_values_df = add_cumulative_counts(counts_df).filter(
        midpoint.between(col("_through") - col("_count"), col("_through"))
    )
    return join_back(
        log, middle_values_df.groupBy(*keys).agg(avg("_value").alias(name)), keys
    )


def value_counts(log: EventLog, keys: Sequence[str], column: str) -> DataFrame:
    """Return how often (``_count``) each ``_value`` occurs in each group, including nulls."""
    return log.rows.groupBy(*keys, log.value(column).alias("_value")).agg(
        count("*").alias("_count")
    )


def join_back(log: EventLog, summary_df: DataFrame, keys: Sequence[str]) -> Transform:
    """Build a transform that left-joins each event to its group's row in ``summary_df``."""
    return lookup(log.rows, summary_df, keys, log.ids, most_rows=log.row_count)


def _aggregate(
    log: EventLog, feature: GroupAggregate, window: WindowSpec | None = None
) -> Column:
    value = log.value(feature.column)
    agg_func = _BUILTIN_AGGREGATES[feature.aggregator]

    def apply_window(aggregate: Column) -> Column:
        return aggregate if window is None else aggregate.over(window)

    if feature.aggregator in ("first", "last"):
        nulls_last_order = struct(isnull(log.time), *log.order)
        return apply_window(agg_func(value, when(value.isNotNull(), nulls_last_order)))
    if feature.aggregator in ("std", "var"):
        # Floating-point error from merging partial moments can give a non-zero result when all values are equal.
        is_constant = (apply_window(count(value)) > 1) & (
            apply_window(F.min(value)) == apply_window(F.max(value))
        )
        return when(is_constant, 0.0).otherwise(apply_window(agg_func(value)))
    if feature.aggregator == "nunique" and window is not None:
        rank = when(
            value.isNotNull(), dense_rank().over(window.orderBy(value.asc_nulls_last()))
        )
        return zeroifnull(apply_window(F.max(rank))).cast("long")
    return apply_window(agg_func(value))
