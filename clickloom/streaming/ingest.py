"""Streaming ingestion of CSV deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, shiftright

from clickloom.functions.clock import day_and_hour
from clickloom.operators.joins import lookup
from clickloom.runtime import cached
from clickloom.schema import CLICK_COLUMNS, LABEL, LOCAL_ZONE, SUBMISSION_ID, TIME
from clickloom.sources.batch_table import BatchTable
from clickloom.sources.click_csv import (
    parse_lines,
    get_rejected_lines,
    split_text_payloads,
    get_valid_lines,
)
from clickloom.streaming.base import StreamJob
from clickloom.streaming.history import PartitionedHistory

_COLUMNS = (
    "file_id",
    "line_no",
    "log_name",
    *CLICK_COLUMNS,
    "day",
    "hour",
    LABEL,
    SUBMISSION_ID,
)

# Consecutive file ids share a bucket, so a batch of recent files reads only a few buckets.
_RUN_BITS, _ID_BUCKETS = 16, 256


class DeliveryLoader(StreamJob):
    """Appends valid lines to a typed click table and invalid lines to ``quarantine``, exactly once per file.

    Ingested file ids are tracked in a separate history, so deduplicating redelivered files shuffles only the ids
    rather than the full payloads.
    """

    def __init__(
        self, spark: SparkSession, path: str, time_zone: str = LOCAL_ZONE
    ) -> None:
        super().__init__(spark, path)
        self.quarantine = BatchTable(spark, f"{path}/quarantine")
        self.history = PartitionedHistory(
            spark,
            f"{path}/file_ids",
            pmod(shiftright("file_id", _RUN_BITS), _ID_BUCKETS),
        )
        self._zone = time_zone

    def store(self, batch: DataFrame, batch_id: int) -> None:
        file_ids = batch.select("file_id")
        bucket_counts = self.history.partitions_of(file_ids)
        ingested_ids = self.history.before(batch_id, bucket_counts, file_ids)
        with cached(
            file_ids.distinct().join(ingested_ids, "file_id", "left_anti")
        ) as new_ids:
            self.history.add(new_ids, batch_id, bucket_counts)
            filter_new_files = lookup(
                batch,
                new_ids,
                ["file_id"],
                ["file_id"],
                how="left_semi",
                most_rows=sum(bucket_counts.values()),
            )
            with cached(
                parse_lines(split_text_payloads(filter_new_files(batch)))
            ) as parsed_df:
                self.quarantine.write(get_rejected_lines(parsed_df), batch_id)
                clicks = get_valid_lines(parsed_df).withColumns(
                    day_and_hour(col(TIME), self._zone)
                )
                self.table.write(clicks.select(*_COLUMNS), batch_id)
