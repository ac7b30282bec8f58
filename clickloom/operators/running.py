"""Skew-resistant running aggregates and row numbers that split hot keys and large tables across tasks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, greatest, least, lit

from clickloom.operators.joins import join_on_keys
from clickloom.operators.slices import SLICE, SlicePlan, plan_slices
from clickloom.runtime import Transform

# Aggregates whose partial results can be merged by applying the same function again.
MERGEABLE_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}

CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
PRECEDING_FRAME = (Window.unboundedPreceding, -1)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class RunningAggregate:
    """The ``sum``, ``min`` or ``max`` of a value over a cumulative, preceding or unbounded window frame."""

    how: str
    value: Column
    frame: tuple[int, int] = CUMULATIVE_FRAME


def merge_partial_aggregates(agg_type: str, left: Column, right: Column) -> Column:
    """Merge two partial aggregates, either of which may be null."""
    if agg_type == "sum":
        return coalesce(left + right, left, right)
    return least(left, right) if agg_type == "min" else greatest(left, right)


def prepare_running_aggregates(
    source_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    measures: Mapping[str, RunningAggregate],
    slice_plan: SlicePlan | None = None,
) -> Transform:
    """Return a transform that adds running aggregates per key. ``order_by`` must be unique within a key.

    For hot keys, the window is computed per slice and merged with the other slices' partial aggregates.
    """
    if slice_plan is None:
        slice_plan = plan_slices(source_df, keys, order_by)
    window = Window.partitionBy(*keys, SLICE).orderBy(*order_by)
    partial_aggs = {
        name: MERGEABLE_AGGREGATES[measure.how](measure.value).over(
            window.rowsBetween(*measure.frame)
        )
        for name, measure in measures.items()
    }
    if not slice_plan:
        return (
            lambda df: slice_plan.spread(slice_plan.assign(df, order_by))
            .withColumns(partial_aggs)
            .drop(SLICE)
        )

    offset_cols = {name: f"_carried{index}" for index, name in enumerate(measures)}
    hot_rows_df = slice_plan.assign(source_df.filter(slice_plan.is_hot), order_by)
    offsets_df = _compute_slice_offsets(
        hot_rows_df,
        keys,
        {offset_cols[name]: measure for name, measure in measures.items()},
    )
    merged_aggs = {
        name: merge_partial_aggregates(measure.how, col(name), col(offset_cols[name]))
        for name, measure in measures.items()
    }

    def add_aggregates(df: DataFrame) -> DataFrame:
        sliced_df = slice_plan.spread(slice_plan.assign(df, order_by)).withColumns(
            partial_aggs
        )
        # One row per slice, so the broadcast size is bounded by the limit on slice boundaries.
        joined_df = join_on_keys(sliced_df, broadcast(offsets_df), [*keys, SLICE])
        return joined_df.withColumns(merged_aggs).drop(SLICE, *offset_cols.values())

    return add_aggregates


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates to ``df``."""
    return df.transform(prepare_running_aggregates(df, keys, order_by, measures))


def with_row_numbers(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column],
    keys: Sequence[str] = (),
    *,
    first: int = 0,
    row_count: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers starting at ``first``, per key or globally if no keys are given."""
    slice_plan = plan_slices(df, keys, order_by, row_count)
    add_count = prepare_running_aggregates(
        df, keys, order_by, {name: RunningAggregate("sum", lit(1))}, slice_plan
    )
    return add_count(df).withColumn(name, col(name) + (first - 1))


def _compute_slice_offsets(
    hot_rows_df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Return, per slice, what the other slices of its key contribute to each measure."""
    slice_aggs_df = hot_rows_df.groupBy(*keys, SLICE).agg(
        *(
            MERGEABLE_AGGREGATES[measure.how](measure.value).alias(name)
            for name, measure in measures.items()
        )
    )
    key_window = Window.partitionBy(*keys).orderBy(SLICE)

    def build_offset(name: str, measure: RunningAggregate) -> Column:
        agg_expr = MERGEABLE_AGGREGATES[measure.how](name)
        preceding = agg_expr.over(key_window.rowsBetween(*PRECEDING_FRAME))
        if measure.frame != UNBOUNDED_FRAME:
            return preceding
        following = agg_expr.over(
            key_window.orderBy(desc(SLICE)).rowsBetween(*PRECEDING_FRAME)
        )
        return merge_partial_aggregates(measure.how, preceding, following)

    return slice_aggs_df.withColumns(
        {name: build_offset(name, measure) for name, measure in measures.items()}
    )
