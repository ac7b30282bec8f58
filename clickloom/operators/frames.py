"""Linear-time aggregates over trailing time frames, with hot keys split into slices.

Only *expanding* window frames are used, since Spark recomputes a sliding frame for every row:

* an integer sum is the running total minus the total of the events that have expired;
* min, max and floating-point moments merge the event's own frame-width time block with the unexpired suffix of
  the previous block (van Herk, "A fast algorithm for local minimum and maximum filters", 1992).

Each slice of a hot key also receives synthetic carryover rows that summarise earlier slices: one per timestamp
that expires within it, and one per run of events that expires after it. No frame is ever copied in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    first,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from clickloom.functions import moments
from clickloom.functions.columns import floor_to
from clickloom.operators.event_log import EventLog
from clickloom.operators.running import (
    MERGEABLE_AGGREGATES,
    CUMULATIVE_FRAME,
    merge_partial_aggregates,
)
from clickloom.operators.slices import SLICE, SlicePlan
from clickloom.runtime import Transform, parallelism

MICROS = "_micros"
EXPIRY_SLICE = "_expiry_slice"
_WIDTH = "_width"
_ORIGIN = "_origin"
_PLACE = "_place"
_MOMENTS = ("moments", "earlier_moments")


@dataclass(frozen=True)
class TrailingMeasure:
    """The sum, min, max, first, last or moments of a value over the events less than ``width`` microseconds older.

    ``earlier_moments`` excludes events at the current event's timestamp.
    """

    how: str
    value: Column
    width: int


def trailing_aggregates(
    log: EventLog, keys: Sequence[str], measures: Mapping[str, TrailingMeasure]
) -> Transform:
    """Build a transform that adds trailing measures of any widths in one shuffle. Frames exclude null timestamps."""
    slices = frame_slices(log, keys, {measure.width for measure in measures.values()})
    has_time = col(log.time).isNotNull()
    input_cols = {MICROS: log.micros, _ORIGIN: col(SLICE)}
    input_cols |= {
        name: when(has_time, measure.value) for name, measure in measures.items()
    }
    window = Window.partitionBy(*keys, SLICE).orderBy(MICROS, _ORIGIN, *log.ids)
    result_cols = {
        name: _aggregate_over_frame(col(name), measure, window)
        for name, measure in measures.items()
        if measure.how not in _MOMENTS
    }
    hot_df = slices.assign(
        log.rows.filter(slices.is_hot & has_time), log.order
    ).withColumns(input_cols)
    carryover_df = (
        _build_carryover_rows(hot_df, log, slices, measures) if slices else None
    )

    def transform(df: DataFrame) -> DataFrame:
        partitioned_df = slices.spread(
            add_synthetic_rows(
                slices.assign(df, log.order).withColumns(input_cols), carryover_df
            )
        )
        result_df = partitioned_df.withColumn(
            _PLACE, row_number().over(window)
        ).withColumns(result_cols)
        for name in sorted(measures.keys() - result_cols.keys()):
            result_df = _with_moments(result_df, name, measures[name], keys, window)
        return drop_synthetic_rows(result_df, log).drop(_ORIGIN, _PLACE)

    return transform


def frame_slices(
    log: EventLog, keys: Sequence[str], widths: Iterable[int], stretch: int = 1
) -> SlicePlan:
    """Split hot keys into slices, limiting how many events arrive or expire in each."""
    expiry_positions = [expiry_position(log, log.micros + width) for width in widths]
    return log.slices(keys, log.order, expiry_positions, stretch)


def expiry_position(log: EventLog, micros: Column) -> list[Column]:
    """Return the sort key just before all events at the given timestamp."""
    return [
        micros,
        *(lit(None).cast(log.rows.schema[name].dataType) for name in log.ids),
    ]


def add_synthetic_rows(df: DataFrame, synthetic_df: DataFrame | None) -> DataFrame:
    """Append synthetic rows. Their IDs are null, so they sort before events with the same timestamp."""
    return (
        df
        if synthetic_df is None
        else df.unionByName(synthetic_df, allowMissingColumns=True)
    )


def drop_synthetic_rows(df: DataFrame, log: EventLog) -> DataFrame:
    """Drop the synthetic rows and the helper columns used to partition and sort them."""
    return df.filter(col(log.ids[0]).isNotNull()).drop(MICROS, SLICE)


def expired_window(window: WindowSpec, width: int) -> WindowSpec:
    """Restrict an event-ordered window to rows at least ``width`` microseconds older than the current row."""
    return window.orderBy(MICROS).rangeBetween(Window.unboundedPreceding, -width)


def _aggregate_over_frame(
    value: Column, measure: TrailingMeasure, window: WindowSpec
) -> Column:
    cumulative_window = window.rowsBetween(*CUMULATIVE_FRAME)
    # From the slice's latest row back to the earliest one that is still in the frame.
    unexpired_window = window.orderBy(desc(MICROS)).rangeBetween(
        Window.unboundedPreceding, measure.width - 1
    )
    if measure.how == "sum":
        return F.sum(value).over(cumulative_window) - zeroifnull(
            F.sum(value).over(expired_window(window, measure.width))
        )
    if measure.how == "last":
        latest_micros = F.max(when(value.isNotNull(), col(MICROS))).over(
            cumulative_window
        )
        return when(
            latest_micros > col(MICROS) - measure.width,
            last(value, ignorenulls=True).over(cumulative_window),
        )
    if measure.how == "first":
        row_num = when(value.isNotNull(), col(_PLACE))
        return when(
            F.min(row_num).over(unexpired_window) <= col(_PLACE),
            min_by(value, row_num).over(unexpired_window),
        )

    block = floor_to(col(MICROS), measure.width)
    latest_block_sign = 1 if measure.how == "max" else -1

    def get_block_extremum(
        target_block: Column, frame: WindowSpec, sign: int
    ) -> Column:
        block_value = struct((sign * block).alias("block"), value.alias("value"))
        extremum = MERGEABLE_AGGREGATES[measure.how](
            when(value.isNotNull(), block_value)
        ).over(frame)
        return when(extremum["block"] == sign * target_block, extremum["value"])

    current_extremum = get_block_extremum(block, cumulative_window, latest_block_sign)
    previous_extremum = get_block_extremum(
        block - measure.width, unexpired_window, -latest_block_sign
    )
    return merge_partial_aggregates(measure.how, current_extremum, previous_extremum)


def _with_moments(
    df: DataFrame,
    name: str,
    measure: TrailingMeasure,
    keys: Sequence[str],
    window: WindowSpec,
) -> DataFrame:
    """Merge the moments of the current block's prefix with those of the previous block's unexpired suffix."""
    row_moments = col(name)
    block = floor_to(col(MICROS), measure.width)
    block_window = window.partitionBy(*keys, SLICE, block)
    cumulative_window = prefix_window = block_window.rowsBetween(*CUMULATIVE_FRAME)
    if measure.how == "earlier_moments":
        prefix_window = expired_window(block_window, 1)
    suffix_window = block_window.orderBy(desc(MICROS)).rangeBetween(*CUMULATIVE_FRAME)
    unexpired_window = window.orderBy(desc(MICROS)).rangeBetween(
        Window.unboundedPreceding, measure.width - 1
    )
    for partial_col, origin_frame, frame in (
        ("_head", cumulative_window, prefix_window),
        ("_tail", suffix_window, suffix_window),
    ):
        df = df.withColumn(
            partial_col,
            first(row_moments["origin"], ignorenulls=True).over(origin_frame),
        )
        sums = moments.sum_moments(
            row_moments,
            col(partial_col),
            lambda term, frame=frame: F.sum(term).over(frame),
        )
        df = df.withColumn("_sums", sums).withColumn(
            partial_col, moments.with_origin(col("_sums"), col(partial_col))
        )
    df = df.withColumn(
        "_tail",
        when(
            F.min(MICROS).over(unexpired_window) < block,
            last("_tail").over(unexpired_window),
        ),
    )
    return df.withColumn(name, moments.merge_moments(col("_head"), col("_tail"))).drop(
        "_head", "_tail", "_sums"
    )


def _build_carryover_rows(
    hot_df: DataFrame,
    log: EventLog,
    slices: SlicePlan,
    measures: Mapping[str, TrailingMeasure],
) -> DataFrame:
    """For each slice, pre-aggregate the events from earlier slices that fall within its frames."""
    keys = slices.keys
    widths = sorted({measure.width for measure in measures.values()})
    width_masked_cols = {
        name: when(col(_WIDTH) == measure.width, col(name))
        for name, measure in measures.items()
    }
    event_id = col(log.ids[0]) if len(log.ids) == 1 else struct(*log.ids)
    per_timestamp_df = _merge_row_groups(
        hot_df, [*keys, _ORIGIN, MICROS], measures, event_id
    )
    per_timestamp_df = per_timestamp_df.withColumn(
        _WIDTH, explode(lit(widths))
    ).withColumns(width_masked_cols)
    per_timestamp_df = slices.assign(
        per_timestamp_df, expiry_position(log, col(MICROS) + col(_WIDTH)), EXPIRY_SLICE
    )
    slices_to_expiry = col(EXPIRY_SLICE) - col(_ORIGIN)
    expiring_df = per_timestamp_df.filter(slices_to_expiry > 0).withColumn(
        SLICE, col(EXPIRY_SLICE)
    )
    spanning_df = per_timestamp_df.filter(slices_to_expiry > 1).repartition(
        parallelism(hot_df.sparkSession), *keys, _ORIGIN
    )
    group_cols = [*keys, _ORIGIN, EXPIRY_SLICE]
    if any(measure.how == "earlier_moments" for measure in measures.values()):
        # A slice's last timestamp may also occur in later slices, which must distinguish it from earlier timestamps.
        is_last = col(MICROS) == F.max(MICROS).over(Window.partitionBy(*keys, _ORIGIN))
        spanning_df = spanning_df.withColumn("_is_last", is_last)
        group_cols = [*group_cols, "_is_last"]
    spanning_df = _merge_row_groups(
        spanning_df, group_cols, measures, col(MICROS), F.max(MICROS).alias(MICROS)
    )
    spanning_df = spanning_df.withColumn(
        SLICE, explode(sequence(col(_ORIGIN) + 1, col(EXPIRY_SLICE) - 1))
    )
    columns = [*keys, SLICE, _ORIGIN, MICROS, *measures]
    return expiring_df.select(*columns).unionByName(spanning_df.select(*columns))


def _merge_row_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    measures: Mapping[str, TrailingMeasure],
    sort_key: Column,
    *extra_aggs: Column,
) -> DataFrame:
    """Reduce each group of adjacent rows to one row with a partial aggregate for every measure."""

    def merge(how: str, value: Column, origin: Column) -> Column:
        if how in _MOMENTS:
            return moments.with_origin(
                moments.sum_moments(value, origin, F.sum), F.min(origin)
            )
        if how in MERGEABLE_AGGREGATES:
            return MERGEABLE_AGGREGATES[how](value)
        return (min_by if how == "first" else max_by)(
            value, when(value.isNotNull(), sort_key)
        )

    origin_cols = {
        f"{name}_origin": F.min(col(name)["origin"]).over(
            Window.partitionBy(*group_cols)
        )
        for name, measure in measures.items()
        if measure.how in _MOMENTS
    }
    agg_exprs = (
        merge(measure.how, col(name), col(f"{name}_origin")).alias(name)
        for name, measure in measures.items()
    )
    return df.withColumns(origin_cols).groupBy(*group_cols).agg(*extra_aggs, *agg_exprs)
