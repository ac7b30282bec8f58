"""Apply user-defined reducers to groups and trailing window frames."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log2, pandas_udf, when
from pyspark.sql.types import IntegralType

from clickloom.functions.clock import MICROS_PER_MINUTE
from clickloom.operators.definitions import GroupAggregate, Reducer, RollingAggregate
from clickloom.operators.event_log import EventLog
from clickloom.operators.groups import join_back, value_counts
from clickloom.operators.running import RunningAggregate, prepare_running_aggregates
from clickloom.operators.slices import SlicePlan, plan_slices
from clickloom.runtime import Transform, repartition_by

# Add and subtract fractional terms as decimals so floating-point error does not accumulate within a key.
_TERM_DECIMAL_TYPE = "decimal(36,14)"


def _entropy(distinct: Column, total: Column, weighted_log_sum: Column) -> Column:
    entropy_bits = log2(total) - weighted_log_sum / total
    return when(distinct == 1, 0.0).when(distinct > 1, entropy_bits)


DISTINCT_COUNT = Reducer(
    "nunique", lambda value, count: [lit(1)], lambda distinct: distinct
)
ENTROPY = Reducer(
    "entropy", lambda value, count: [lit(1), count, count * log2(count)], _entropy
)


def group_reduce(log: EventLog, name: str, feature: GroupAggregate) -> Transform:
    """Return a transform that adds a reducer's result over each event's entire group."""
    reducer = feature.aggregator
    value = col("_value")
    sums = (
        F.sum(when(value.isNotNull(), term).otherwise(0))
        for term in reducer.terms(value, col("_count"))
    )
    grouped = value_counts(log, feature.keys, feature.column).groupBy(*feature.keys)
    return join_back(log, grouped.agg(reducer.finish(*sums).alias(name)), feature.keys)


def group_reduce_in_python(
    log: EventLog, name: str, feature: GroupAggregate
) -> Transform:
    """Return a transform that applies a ``PythonReducer`` to each group's value counts in a pandas UDF."""
    reduce_func = feature.aggregator.function

    def reduce_counts(values: pd.Series, counts: pd.Series) -> float:
        sort_indices = values.argsort()
        return float(
            reduce_func(
                values.to_numpy()[sort_indices], counts.to_numpy()[sort_indices]
            )
        )

    counts_df = value_counts(log, feature.keys, feature.column).where(
        col("_value").isNotNull()
    )
    result = pandas_udf(reduce_counts, "double")("_value", "_count")
    return join_back(
        log, counts_df.groupBy(*feature.keys).agg(result.alias(name)), feature.keys
    )


def rolling_reduce(log: EventLog, name: str, feature: RollingAggregate) -> Transform:
    """Return a transform that adds a reducer's result, or the distinct count, over each event's trailing frame.

    Each event updates the count of its value twice: on entering the frame and on expiring. A running sum
    per value tracks that count, and a running sum per key accumulates the resulting term deltas. The
    cost is linear in the number of events, regardless of frame length or value cardinality.
    """
    reducer = DISTINCT_COUNT if feature.aggregator == "nunique" else feature.aggregator
    keys = feature.keys
    value_keys = (*feature.keys, "_value")
    order_by = [col("_micros"), col("_step"), *map(col, log.ids)]

    deltas_df = _build_delta_events(log.rows, log, feature)
    key_plan = plan_slices(deltas_df, keys, order_by, 2 * log.row_count, stretch=2)
    value_plan = SlicePlan(value_keys)
    if key_plan:
        value_plan = plan_slices(
            deltas_df, value_keys, order_by, 2 * log.row_count, stretch=2
        )

    count_agg = {"_count": RunningAggregate("sum", col("_step"))}
    add_value_counts = prepare_running_aggregates(
        deltas_df, value_keys, order_by, count_agg, value_plan
    )
    counts_df = add_value_counts(deltas_df)
    term_deltas, term_types = _term_deltas(counts_df, reducer)
    sums = {
        f"_term{index}": RunningAggregate("sum", delta)
        for index, delta in enumerate(term_deltas)
    }
    add_term_sums = prepare_running_aggregates(
        counts_df, keys, order_by, sums, key_plan or SlicePlan(key_plan.keys)
    )
    result = reducer.finish(
        *(col(term).cast(dtype) for term, dtype in zip(sums, term_types))
    )
    is_arrival = col("_step") > 0
    # An expiry only changes the distinct count if it removes the last occurrence of a value.
    is_relevant = (
        is_arrival | (col("_count") == 0) if reducer is DISTINCT_COUNT else lit(True)
    )

    def add_feature(df: DataFrame) -> DataFrame:
        events_df = _build_delta_events(df, log, feature)
        if not key_plan:
            events_df = repartition_by(events_df, keys, key_plan.tasks)
        arrivals_df = add_term_sums(
            add_value_counts(events_df).where(is_relevant)
        ).where(is_arrival)
        result_df = arrivals_df.withColumn(
            name, when(col(log.time).isNotNull(), result)
        )
        return result_df.drop("_micros", "_step", "_value", "_count", *sums)

    return add_feature


def _build_delta_events(
    df: DataFrame, log: EventLog, feature: RollingAggregate
) -> DataFrame:
    """Union ``df`` as +1 events with a -1 event, pruned to the required columns, at each value's expiry time."""
    value = when(col(log.time).isNotNull(), log.value(feature.column))
    arrivals_df = df.withColumns(
        {"_micros": log.micros, "_step": lit(1), "_value": value}
    )
    expiries_df = log.rows.where(value.isNotNull()).select(
        *dict.fromkeys([*feature.keys, *log.ids]),
        (log.micros + feature.minutes * MICROS_PER_MINUTE).alias("_micros"),
        lit(-1).alias("_step"),
        value.alias("_value"),
    )
    return arrivals_df.unionByName(expiries_df, allowMissingColumns=True)


def _term_deltas(
    counts_df: DataFrame, reducer: Reducer
) -> tuple[list[Column], list[str]]:
    """Return each term's per-event delta and the data type its sum is passed to ``reducer.finish`` as."""
    value = col("_value")
    new_count = col("_count")
    term_schema = counts_df.select(*reducer.terms(value, new_count)).schema
    integral_flags = [isinstance(field.dataType, IntegralType) for field in term_schema]

    def build_terms(count: Column) -> list[Column]:
        is_present = value.isNotNull() & (count > 0)
        return [
            when(is_present, term)
            .otherwise(0)
            .cast("long" if is_integral else _TERM_DECIMAL_TYPE)
            for term, is_integral in zip(reducer.terms(value, count), integral_flags)
        ]

    deltas = [
        new - old
        for new, old in zip(
            build_terms(new_count), build_terms(new_count - col("_step"))
        )
    ]
    return deltas, [
        "long" if is_integral else "double" for is_integral in integral_flags
    ]
