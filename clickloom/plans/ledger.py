"""Upsert workers' score reports into the persisted feature search ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, isnull, lit, max_by, size, when

from clickloom.functions.columns import nan_to_null
from clickloom.operators.subsets import REPORT_ID, SEARCH_ID, normalize_names
from clickloom.sources.batch_table import BatchTable

_SUBSET_KEY = [SEARCH_ID, "names"]


class ScoreLedger:
    """The latest valid score for each search and subset.

    Each batch is deduplicated and appended to a staging table (``inbox``), with a rejection reason for
    invalid reports. Staged batches are then merged into the ledger. The result is unaffected by duplicate
    reports, batch order or an interruption between the two steps.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._inbox = BatchTable(spark, f"{path}/inbox")
        self._entries = BatchTable(spark, f"{path}/entries", _SUBSET_KEY)

    def record(self, searches: DataFrame, reports: DataFrame) -> None:
        """Validate a batch of reports and upsert the valid scores by search and subset."""
        new_reports = reports.dropDuplicates([REPORT_ID])
        if self._inbox.batches():
            new_reports = new_reports.join(
                self._inbox.read().select(REPORT_ID), REPORT_ID, "left_anti"
            )
        self._inbox.write(
            validate_reports(searches, new_reports), self._inbox.next_batch()
        )
        for batch_id in range(self._entries.next_batch(), self._inbox.next_batch()):
            self._fold_in(batch_id)

    def read(self) -> DataFrame:
        """Return the latest score and valid report count for each search and set of ``names``."""
        return self._entries.read()

    def rejected(self) -> DataFrame:
        """Return the invalid reports with their rejection ``reason``."""
        return self._inbox.read().filter(col("reason").isNotNull())

    def _fold_in(self, batch_id: int) -> None:
        valid_reports = self._inbox.read_batch(batch_id).filter(isnull("reason"))
        entries = valid_reports.select(
            *_SUBSET_KEY, "score", REPORT_ID, lit(1).cast("long").alias("reports")
        )
        if batch_id:
            affected_keys = valid_reports.select(*_SUBSET_KEY).distinct()
            entries = entries.unionByName(
                self.read().join(affected_keys, _SUBSET_KEY, "left_semi")
            )
        merged = entries.groupBy(*_SUBSET_KEY).agg(
            max_by("score", REPORT_ID).alias("score"),
            F.max(REPORT_ID).alias(REPORT_ID),
            F.sum("reports").alias("reports"),
        )
        self._entries.write(merged, batch_id)


def validate_reports(searches: DataFrame, reports: DataFrame) -> DataFrame:
    """Add each report's normalized ``names`` and rejection ``reason``, which is null for valid reports."""
    search_features = searches.select(SEARCH_ID, col("features").alias("offered"))
    reason = (
        when(isnull("offered"), "unknown_search")
        .when(isnull("names") | (size("names") == 0), "no_features")
        .when(size(array_except("names", "offered")) > 0, "unknown_feature")
        .when(nan_to_null(col("score")).isNull(), "no_score")
    )
    joined = reports.withColumn("names", normalize_names("features")).join(
        search_features, SEARCH_ID, "left"
    )
    return joined.withColumn("reason", reason).drop("offered")
