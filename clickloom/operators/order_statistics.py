"""Exact rolling medians and ranks.

Spark slices, shuffles and sorts the events and finds each frame's bounds; a vectorised helper then
computes the statistic from the sorted batches. Earlier slices of a hot key are carried over as value
counts, so events that stay in frame for an entire slice add only one row per distinct value to it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    isnull,
    lead,
    row_number,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from clickloom.functions import range_order
from clickloom.functions.batches import SPAN
from clickloom.functions.clock import MICROS_PER_MINUTE
from clickloom.functions.columns import indicator
from clickloom.functions.range_order import VALUE, WEIGHT
from clickloom.operators import frames
from clickloom.operators.definitions import PythonReducer, RollingAggregate
from clickloom.operators.event_log import EventLog
from clickloom.operators.frames import EXPIRY_SLICE, MICROS
from clickloom.operators.slices import SLICE, SlicePlan
from clickloom.runtime import Transform

_BAND = "_band"


def rolling_of_values(log: EventLog, name: str, feature: RollingAggregate) -> Transform:
    """Build a transform that adds the exact median, or a ``PythonReducer``'s result, for each event's frame."""
    statistic = range_order.median
    if isinstance(feature.aggregator, PythonReducer):
        statistic = partial(range_order.apply_to_counts, feature.aggregator.function)
    width = feature.minutes * MICROS_PER_MINUTE
    value = _numeric_value(log, feature.column)
    slices = frames.frame_slices(log, feature.keys, [width])
    return _prepare_frame_statistic(
        log, slices, width, value, statistic, StructField(name, DoubleType())
    )


def rolling_rank(log: EventLog, name: str, feature: RollingAggregate) -> Transform:
    """Build a transform that counts the values in each event's frame that are less than or equal to its own.

    A hot key's values are range-partitioned into bands. The rank is the count in lower bands plus the rank
    within the event's own band, so value counts stay small even if every value is distinct.
    """
    keys = feature.keys
    width = feature.minutes * MICROS_PER_MINUTE
    value = _numeric_value(log, feature.column)
    bands = log.slices(keys, [value])
    has_value = value.isNotNull()
    rank_field = StructField(name, LongType())
    lower_count_field = StructField("_lower", LongType())
    if not bands:
        add_rank = _prepare_frame_statistic(
            log, bands, width, value, range_order.count_at_most, rank_field
        )
        return lambda df: add_rank(df).withColumn(name, when(has_value, col(name)))

    banded_log = EventLog(
        bands.assign(log.rows, [value], _BAND), log.ids, log.time, log.row_count
    )
    # A band is already about the size of one slice; only a band of equal values needs further splitting.
    band_slices = frames.frame_slices(banded_log, (*keys, _BAND), [width], stretch=3)
    add_band_rank = _prepare_frame_statistic(
        banded_log, band_slices, width, value, range_order.count_at_most, rank_field
    )
    slices = frames.frame_slices(log, keys, [width])
    band = when(has_value, col(_BAND))
    add_lower_band_count = _prepare_frame_statistic(
        banded_log, slices, width, band, range_order.count_below, lower_count_field
    )

    def transform(df: DataFrame) -> DataFrame:
        ranked_df = add_lower_band_count(
            add_band_rank(bands.assign(df, [value], _BAND))
        )
        return ranked_df.withColumn(
            name, when(has_value, col(name) + col("_lower"))
        ).drop(_BAND, "_lower")

    return transform


def _numeric_value(log: EventLog, column: str) -> Column:
    return log.value(column).cast("double" if log.is_fractional(column) else "long")


def _prepare_frame_statistic(
    log: EventLog,
    slices: SlicePlan,
    width: int,
    value: Column,
    statistic: range_order.Statistic,
    output_field: StructField,
) -> Transform:
    has_time = col(log.time).isNotNull()
    is_valid = has_time & value.isNotNull()
    input_cols = {MICROS: log.micros, VALUE: value, WEIGHT: indicator(is_valid)}
    hot_df = slices.assign(
        log.rows.filter(slices.is_hot & is_valid), log.order
    ).withColumns(input_cols)
    carryover_df = _carry_in_counts(hot_df, log, slices, width) if slices else None

    partition_cols = [*slices.keys, SLICE]
    window = Window.partitionBy(*partition_cols).orderBy(MICROS, *log.ids)
    rows_in_frame = row_number().over(window) - count("*").over(
        frames.expired_window(window, width)
    )

    def transform(df: DataFrame) -> DataFrame:
        sorted_df = (
            slices.spread(
                frames.add_synthetic_rows(
                    slices.assign(df, log.order).withColumns(input_cols), carryover_df
                )
            )
            .withColumn(SPAN, when(isnull(MICROS), 1).otherwise(rows_in_frame))
            .sortWithinPartitions(*partition_cols, MICROS, *log.ids)
        )
        result_df = sorted_df.mapInArrow(
            partial(
                range_order.append_statistic,
                statistic=statistic,
                name=output_field.name,
            ),
            StructType([*sorted_df.schema, output_field]),
        )
        events_df = frames.drop_synthetic_rows(result_df, log).drop(VALUE, WEIGHT, SPAN)
        return events_df.withColumn(
            output_field.name, when(has_time, col(output_field.name))
        )

    return transform


def _carry_in_counts(
    hot_df: DataFrame, log: EventLog, slices: SlicePlan, width: int
) -> DataFrame:
    """For each slice, return the value counts of events from earlier slices that fall within its frames."""
    per_timestamp_df = hot_df.groupBy(*slices.keys, SLICE, MICROS, VALUE).agg(
        count("*").alias(WEIGHT)
    )
    per_timestamp_df = slices.assign(
        per_timestamp_df, frames.expiry_position(log, col(MICROS) + width), EXPIRY_SLICE
    )
    slices_to_expiry = col(EXPIRY_SLICE) - col(SLICE)
    expiring_df = (
        per_timestamp_df.filter(slices_to_expiry > 0)
        .withColumn(SLICE, col(EXPIRY_SLICE))
        .drop(EXPIRY_SLICE)
    )
    return expiring_df.unionByName(
        _cross_slice_counts(per_timestamp_df.filter(slices_to_expiry > 1), slices.keys)
    )


def _cross_slice_counts(per_timestamp_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count, per slice and value, the events that arrived in an earlier slice and expire in a later one."""
    entry_delta = struct((col(SLICE) + 1).alias(SLICE), col(WEIGHT).alias(WEIGHT))
    expiry_delta = struct(col(EXPIRY_SLICE).alias(SLICE), (-col(WEIGHT)).alias(WEIGHT))
    deltas_df = (
        per_timestamp_df.select(
            *keys, VALUE, MICROS, inline(array(entry_delta, expiry_delta))
        )
        .groupBy(*keys, VALUE, SLICE)
        .agg(F.sum(WEIGHT).alias(WEIGHT), F.max(MICROS).alias(MICROS))
    )
    window = Window.partitionBy(*keys, VALUE).orderBy(SLICE)
    running_cols = {
        WEIGHT: F.sum(WEIGHT).over(window),
        MICROS: F.max(MICROS).over(window),
        "_next_change": lead(SLICE).over(window),
    }
    return (
        deltas_df.withColumns(running_cols)
        .filter(col(WEIGHT) > 0)
        .withColumn(SLICE, explode(sequence(col(SLICE), col("_next_change") - 1)))
        .drop("_next_change")
    )
