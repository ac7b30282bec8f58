"""Per-key streaming aggregates. Rows are partially aggregated before the shuffle, so hot keys are cheap.

Lateness is unbounded, so Spark's state store would have to retain every group indefinitely. Partial aggregates are
stored in a partitioned history instead, and the groups affected by a batch are recomputed from their time partitions.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, zeroifnull

from clickloom.functions.clock import bin_number, bucket_start
from clickloom.operators.joins import lookup
from clickloom.operators.periodicity import BUCKET, compute_spectral_spreads
from clickloom.runtime import cached
from clickloom.schema import LABEL, TIME
from clickloom.streaming.base import DEFAULT_PERIOD_MINUTES, StreamJob, period_of
from clickloom.streaming.history import PartitionedHistory


class _BucketAggregator(StreamJob, ABC):
    """Maintains one row per group, computed from partial aggregates by ``group_cols`` and ``detail_col``.

    The last column of ``group_cols`` must be the time bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        group_cols: Sequence[str],
        detail_col: str,
        period_minutes: int,
    ) -> None:
        super().__init__(spark, path, group_cols)
        self._group, self._detail = group_cols, detail_col
        self.history = PartitionedHistory(
            spark,
            f"{path}/subtotals",
            period_of(col(group_cols[-1]), period_minutes),
            self._subtotals,
        )

    @abstractmethod
    def _subtotals(self, df: DataFrame) -> DataFrame:
        """Aggregate transformed clicks, or existing partial aggregates, by the group and detail columns."""

    @abstractmethod
    def _totals(self, subtotals: DataFrame) -> DataFrame:
        """Compute each group's final result from its partial aggregates."""

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(self._subtotals(batch)) as new_subtotals:
            period_counts = self.history.partitions_of(new_subtotals)
            stored_df = self.history.before(batch_id, period_counts, new_subtotals)
            affected_groups = new_subtotals.select(*self._group).distinct()
            row_count = sum(period_counts.values())
            filter_affected = lookup(
                stored_df,
                affected_groups,
                self._group,
                [self._detail],
                how="left_semi",
                most_rows=row_count,
            )
            self.history.add(new_subtotals, batch_id, period_counts)
            self.table.write(
                self._totals(new_subtotals.unionByName(filter_affected(stored_df))),
                batch_id,
            )


class HourlyTotals(_BucketAggregator):
    """Computes clicks, exact distinct app count, downloads and last click time per key and UTC hour."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = ("ip",),
        period_minutes: int = DEFAULT_PERIOD_MINUTES,
    ) -> None:
        super().__init__(spark, path, [*keys, "hour_start"], "app", period_minutes)

    def transform(self, stream: DataFrame) -> DataFrame:
        event_time = col(TIME)
        download_flag = zeroifnull(col(LABEL).cast("int"))
        columns = {
            "hour_start": bucket_start(event_time, 60),
            "clicks": lit(1),
            "downloads": download_flag,
            "last_click": event_time,
        }
        return stream.filter(event_time.isNotNull()).withColumns(columns)

    def _subtotals(self, df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("clicks", "downloads"))
        return df.groupBy(*self._group, "app").agg(
            *sums, F.max("last_click").alias("last_click")
        )

    def _totals(self, subtotals: DataFrame) -> DataFrame:
        return subtotals.groupBy(*self._group).agg(
            F.sum("clicks").alias("clicks"),
            count_distinct("app").alias("apps"),
            F.sum("downloads").alias("downloads"),
            F.max("last_click").alias("last_click"),
        )


class BucketSpreads(_BucketAggregator):
    """Computes the click count and spectral spread per key and time bucket."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = ("ip",),
        minutes: int = 10,
        period_minutes: int = DEFAULT_PERIOD_MINUTES,
    ) -> None:
        super().__init__(spark, path, [*keys, BUCKET], "bin_no", period_minutes)
        self._keys, self._minutes = keys, minutes

    def transform(self, stream: DataFrame) -> DataFrame:
        event_time = col(TIME)
        columns = {
            BUCKET: bucket_start(event_time, self._minutes),
            "bin_no": bin_number(event_time, self._minutes),
        }
        return stream.filter(event_time.isNotNull()).withColumns(
            {**columns, "clicks": lit(1)}
        )

    def _subtotals(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._group, "bin_no").agg(F.sum("clicks").alias("clicks"))

    def _totals(self, subtotals: DataFrame) -> DataFrame:
        return compute_spectral_spreads(
            self._subtotals(subtotals.repartition(*self._group)), self._keys
        )
