"""Per-click streaming features.

A click can arrive arbitrarily late, and its features depend on adjacent clicks in event time. Keeping every key's
clicks in the state store would let hot keys grow without bound, so state lives in a time-partitioned history instead:
each batch reads the relevant stored clicks and runs the batch operators on the union of new and stored clicks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    inline,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from clickloom.functions.clock import MICROS_PER_MINUTE
from clickloom.functions.columns import floor_to
from clickloom.operators.definitions import ClickGap, RollingAggregate
from clickloom.operators.event_log import EventLog
from clickloom.operators.features import add_features
from clickloom.operators.joins import lookup
from clickloom.runtime import cached
from clickloom.schema import LOG_POSITION, TIME
from clickloom.streaming.base import DEFAULT_PERIOD_MINUTES, StreamJob, period_of
from clickloom.streaming.history import PartitionedHistory

_IS_NEW = "_is_new"


class RecentClickCounts(StreamJob):
    """Counts the same-key clicks in each click's trailing window, as of its arrival. Counts are never updated.

    The stream must be in ``log_pos`` order across batches. The count is then the rank of the click's
    position within its trailing window, regardless of batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = ("ip",),
        minutes: int = 5,
        period_minutes: int = DEFAULT_PERIOD_MINUTES,
    ) -> None:
        super().__init__(spark, path)
        self._keys = list(keys)
        self._width = minutes * MICROS_PER_MINUTE
        self._feature = RollingAggregate(keys, minutes, "rank", LOG_POSITION)
        self.history = PartitionedHistory(
            spark, f"{path}/clicks", period_of(col(TIME), max(period_minutes, minutes))
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(LOG_POSITION, *self._keys, TIME)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        window_start = timestamp_micros(unix_micros(TIME) - (self._width - 1))
        window_bounds = batch.withColumn(TIME, explode(array(TIME, window_start)))
        period_counts = self.history.partitions_of(window_bounds)

        # A stored click is needed if it shares a key and a window-sized time block with a new window's start or end.
        time_block = floor_to(unix_micros(TIME), self._width)
        join_keys = [*self._keys, "_block"]
        stored_df = self.history.before(batch_id, period_counts, batch).withColumn(
            "_block", time_block
        )
        required_blocks = (
            window_bounds.withColumn("_block", time_block)
            .select(*join_keys)
            .dropna(subset="_block")
            .distinct()
        )
        filter_required = lookup(
            stored_df,
            required_blocks,
            join_keys,
            [LOG_POSITION],
            how="left_semi",
            most_rows=sum(period_counts.values()),
        )

        self.history.add(batch, batch_id, period_counts)
        with cached(_union_new_and_stored(batch, filter_required(stored_df))) as clicks:
            counts_df = add_features(
                EventLog(clicks, LOG_POSITION), {"recent_clicks": self._feature}
            )
            self.table.write(counts_df.filter(_IS_NEW).drop(_IS_NEW), batch_id)


class NextClickGaps(StreamJob):
    """Upserts the gap from each click to the next click with the same key, handling out-of-order arrivals.

    A new click's neighbours are either in its own period or are their key's first or last click in another. These
    boundary clicks are stored separately in ``ends``, hash-partitioned by key into ``key_buckets`` buckets, to avoid
    scanning other periods.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = ("ip", "app", "device", "os"),
        period_minutes: int = DEFAULT_PERIOD_MINUTES,
        key_buckets: int = 8,
    ) -> None:
        super().__init__(spark, path, [LOG_POSITION])
        self._keys = list(keys)
        self._period = period_of(col(TIME), period_minutes)
        self.history = PartitionedHistory(spark, f"{path}/clicks", self._period)
        self.ends = PartitionedHistory(
            spark,
            f"{path}/ends",
            pmod(xxhash64(*keys), lit(key_buckets)),
            self._ends_of,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(LOG_POSITION, *self._keys, TIME)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        timestamped_df = batch.filter(col(TIME).isNotNull())
        period_counts = self.history.partitions_of(timestamped_df)
        bucket_counts = self.ends.partitions_of(timestamped_df)
        row_count = sum(period_counts.values())
        boundaries_df = self.ends.before(batch_id, bucket_counts, batch)
        batch_keys = timestamped_df.select(*self._keys).distinct()
        boundary_clicks = lookup(
            boundaries_df,
            batch_keys,
            self._keys,
            [LOG_POSITION],
            how="left_semi",
            most_rows=row_count,
        )(boundaries_df)
        same_period_clicks = self._in_same_period(
            self.history.before(batch_id, period_counts, batch),
            timestamped_df,
            row_count,
        )

        self.history.add(timestamped_df, batch_id, period_counts)
        self.ends.add(self._ends_of(timestamped_df), batch_id, bucket_counts)
        features = {
            "next_gap": ClickGap(self._keys),
            "_gap_so_far": ClickGap([*self._keys, _IS_NEW]),
        }
        with cached(
            _union_new_and_stored(
                batch, boundary_clicks.unionByName(same_period_clicks).distinct()
            )
        ) as clicks:
            gaps_df = add_features(EventLog(clicks, LOG_POSITION), features)
            is_new_or_updated = col(_IS_NEW) | (col("next_gap") != col("_gap_so_far"))
            self.table.write(
                gaps_df.filter(is_new_or_updated).drop(_IS_NEW, "_gap_so_far"), batch_id
            )

    def _in_same_period(
        self, stored_df: DataFrame, new_df: DataFrame, row_count: int
    ) -> DataFrame:
        """Return, per key and period, the stored clicks at or after the earliest new click, plus the preceding one."""
        group_cols = [*self._keys, "_period"]
        stored_df, new_df = (
            clicks.withColumn("_period", self._period) for clicks in (stored_df, new_df)
        )
        earliest_df = new_df.groupBy(*group_cols).agg(F.min(TIME).alias("_earliest"))
        join_earliest = lookup(
            stored_df,
            earliest_df,
            group_cols,
            [LOG_POSITION],
            how="inner",
            most_rows=row_count,
        )
        # All older clicks share a null subgroup key, so the max keeps only the latest of them.
        subgroup_key = when(col(TIME) >= col("_earliest"), col(LOG_POSITION))
        latest_click = F.max(struct(TIME, LOG_POSITION)).alias("_click")
        return (
            join_earliest(stored_df)
            .groupBy(*group_cols, subgroup_key)
            .agg(latest_click)
            .select(*self._keys, "_click.*")
        )

    def _ends_of(self, clicks: DataFrame) -> DataFrame:
        click = struct(TIME, LOG_POSITION)
        first_and_last = array_distinct(array(F.min(click), F.max(click))).alias(
            "_ends"
        )
        return (
            clicks.groupBy(*self._keys, self._period)
            .agg(first_and_last)
            .select(*self._keys, inline("_ends"))
        )


def _union_new_and_stored(new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    return new_df.withColumn(_IS_NEW, lit(True)).union(
        stored_df.select(*new_df.columns, lit(False))
    )
