"""Incrementally update stored features as new batches of clicks arrive."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from clickloom.functions.columns import named
from clickloom.operators.definitions import Feature
from clickloom.operators.event_log import EventLog
from clickloom.operators.features import add_features
from clickloom.operators.joins import lookup
from clickloom.runtime import materialize
from clickloom.sources.batch_table import BatchTable

_INSERTED_IN = "_inserted_in"
_CHANGED_IN = "_changed_in"


class LiveFeatureTable:
    """A table of clicks whose features always match a full recomputation over all ingested data.

    Group sizes and next-click gaps depend on later rows, so new clicks can change existing ones. Only the
    affected groups are recomputed, and only new and changed rows are written, in one atomic batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ids: Sequence[str],
        features: Mapping[str, Feature],
    ) -> None:
        self.table = BatchTable(spark, path, ids)
        self.ids = list(ids)
        self.features = dict(features)

    def upsert(self, clicks: DataFrame) -> None:
        """Insert new clicks and update affected features. Already stored clicks are skipped, so this is idempotent."""
        batch_id = self.table.next_batch()
        new_rows = clicks.withColumn(_INSERTED_IN, lit(batch_id))
        if batch_id == 0:
            changes = add_features(EventLog(new_rows, self.ids), self.features)
        else:
            existing = self.table.read()
            new_rows = materialize(new_rows.join(existing, self.ids, "left_anti"))
            new_row_count = new_rows.count()
            if not new_row_count:
                return
            changes = self._changes(
                self._touched(existing, new_rows, new_row_count), new_rows
            )
        self.table.write(changes.withColumn(_CHANGED_IN, lit(batch_id)), batch_id)

    def read(self, since_batch: int = 0) -> DataFrame:
        """Return all rows, with ``outcome`` marking each as inserted, updated or unchanged after ``since_batch``."""
        outcome = (
            when(col(_INSERTED_IN) > since_batch, "inserted")
            .when(col(_CHANGED_IN) > since_batch, "updated")
            .otherwise("unchanged")
        )
        return (
            self.table.read()
            .withColumn("outcome", outcome)
            .drop(_INSERTED_IN, _CHANGED_IN)
        )

    def _touched(
        self, existing: DataFrame, new_rows: DataFrame, new_row_count: int
    ) -> DataFrame:
        """Return the existing rows that match a new row on the grouping keys common to all features."""
        join_keys = sorted(
            set.intersection(*(set(feature.keys) for feature in self.features.values()))
        )
        if not join_keys:
            return existing
        affected_keys = new_rows.select(*join_keys).distinct()
        return lookup(
            existing,
            affected_keys,
            join_keys,
            self.ids,
            how="left_semi",
            most_rows=new_row_count,
        )(existing)

    def _changes(self, affected_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
        feature_values = struct(*map(named, self.features))
        existing = affected_rows.withColumn("_earlier_values", feature_values).drop(
            *self.features
        )
        combined = materialize(existing.unionByName(new_rows, allowMissingColumns=True))
        recomputed = add_features(EventLog(combined, self.ids), self.features)
        return recomputed.filter(
            ~feature_values.eqNullSafe(col("_earlier_values"))
        ).drop("_earlier_values")
