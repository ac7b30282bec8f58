"""Time between an event and the n-th previous or next event with the same key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    flatten,
    get,
    lag,
    lit,
    row_number,
    sort_array,
    unix_seconds,
    when,
)

from clickloom.operators.definitions import ClickGap
from clickloom.operators.event_log import EventLog
from clickloom.operators.joins import join_on_keys
from clickloom.operators.running import (
    UNBOUNDED_FRAME,
    RunningAggregate,
    prepare_running_aggregates,
)
from clickloom.operators.slices import SLICE, SlicePlan
from clickloom.runtime import Transform, chain_transforms

# Added to every encoded gap, reserving 0 for "no next click".
GAP_OFFSET = 10

# Up to this shift, timestamps at slice boundaries are broadcast; larger shifts use a self-join on row number.
_MAX_BROADCAST_SHIFT = 16


def click_gaps(
    log: EventLog, keys: Sequence[str], features: Mapping[str, ClickGap]
) -> Transform:
    """Build a transform that adds the gap features of one key set, sharing a shuffle and a sort."""
    slices = log.slices(keys, log.order)
    shifts = sorted({feature.shift for feature in features.values()})
    names_by_shift = {shift: f"_neighbour{index}" for index, shift in enumerate(shifts)}
    window_shifts = {
        shift: name
        for shift, name in names_by_shift.items()
        if abs(shift) <= _MAX_BROADCAST_SHIFT
    }
    join_transforms = [
        _neighbour_by_join(log, slices, shift, name)
        for shift, name in names_by_shift.items()
        if shift not in window_shifts
    ]
    add_neighbours = chain_transforms(
        [_neighbours_by_window(log, slices, window_shifts), *join_transforms]
    )
    seconds = unix_seconds(log.time)
    gap_cols = {
        name: _gap(seconds, col(names_by_shift[gap.shift]), gap.encoded)
        for name, gap in features.items()
    }
    return (
        lambda df: add_neighbours(df)
        .withColumns(gap_cols)
        .drop(*names_by_shift.values())
    )


def _gap(seconds: Column, neighbour_seconds: Column, encoded: bool) -> Column:
    if not encoded:
        return F.abs(neighbour_seconds - seconds)
    return when(
        seconds.isNotNull(), coalesce(neighbour_seconds - seconds + GAP_OFFSET, lit(0))
    )


def _neighbours_by_window(
    log: EventLog, slices: SlicePlan, names_by_shift: Mapping[int, str]
) -> Transform:
    """Find lag/lead epoch seconds with a window per slice, using a broadcast lookup across slice boundaries."""
    partition_cols = [*slices.keys, SLICE]
    # Events with a null timestamp sort first and yield null seconds, so they never count as a neighbour.
    window = Window.partitionBy(*partition_cols).orderBy(log.time, *log.ids)
    lag_cols = {
        name: unix_seconds(lag(log.time, shift).over(window))
        for shift, name in names_by_shift.items()
    }
    row_num = row_number().over(window)
    boundary_distances = {
        "_before": row_num - 1,
        "_after": count("*").over(window.rowsBetween(*UNBOUNDED_FRAME)) - row_num,
    }

    def transform(df: DataFrame) -> DataFrame:
        df = slices.spread(slices.assign(df, log.order))
        if not slices:
            return df.withColumns(lag_cols).drop(SLICE)
        df = df.withColumns(lag_cols | boundary_distances)
        for shift, name in names_by_shift.items():
            boundary_distance = col("_before" if shift > 0 else "_after")
            neighbour_index = (
                lit(0) if abs(shift) == 1 else abs(shift) - 1 - boundary_distance
            )
            cross_slice_seconds = get("_beyond", neighbour_index.cast("int"))
            df = join_on_keys(
                df,
                broadcast(_boundary_neighbour_seconds(log, slices, shift)),
                partition_cols,
            )
            df = df.withColumn(name, coalesce(name, cross_slice_seconds)).drop(
                "_beyond"
            )
        return df.drop(SLICE, *boundary_distances)

    return transform


def _boundary_neighbour_seconds(
    log: EventLog, slices: SlicePlan, shift: int
) -> DataFrame:
    """Return one row per slice with the epoch seconds of the ``abs(shift)`` nearest events past its boundary."""
    num_neighbours = abs(shift)
    is_lead = shift < 0
    partition_cols = [*slices.keys, SLICE]
    sort_order = asc if is_lead else desc
    hot_df = slices.assign(
        log.rows.filter(slices.is_hot & col(log.time).isNotNull()), log.order
    )
    events_df = hot_df.select(*partition_cols, unix_seconds(log.time).alias("_seconds"))
    if num_neighbours == 1:
        boundary_seconds = array((F.min if is_lead else F.max)("_seconds"))
    else:
        row_num = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(sort_order("_seconds"))
        )
        events_df = events_df.withColumn("_place", row_num).filter(
            col("_place") <= num_neighbours
        )
        boundary_seconds = sort_array(collect_list("_seconds"), asc=is_lead)
    adjacent_slices_window = (
        Window.partitionBy(*slices.keys)
        .orderBy(sort_order(SLICE))
        .rowsBetween(1, num_neighbours)
    )
    neighbour_seconds = F.slice(
        flatten(collect_list("_edge").over(adjacent_slices_window)), 1, num_neighbours
    )
    return (
        events_df.groupBy(*partition_cols)
        .agg(boundary_seconds.alias("_edge"))
        .select(*partition_cols, neighbour_seconds.alias("_beyond"))
    )


def _neighbour_by_join(
    log: EventLog, slices: SlicePlan, shift: int, name: str
) -> Transform:
    """Find lag/lead epoch seconds with a self-join on key and row number, which also avoids hot-key skew."""
    add_row_number = prepare_running_aggregates(
        log.rows,
        slices.keys,
        log.order,
        {"_place": RunningAggregate("sum", lit(1))},
        slices,
    )
    shifted_df = add_row_number(log.rows).select(
        *slices.keys,
        (col("_place") + shift).alias("_place"),
        unix_seconds(log.time).alias(name),
    )
    return lambda df: join_on_keys(
        add_row_number(df), shifted_df, [*slices.keys, "_place"]
    ).drop("_place")
