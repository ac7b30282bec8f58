"""A Parquet table written in numbered, append-only batches, for streaming sinks and upserts."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from clickloom.operators.joins import join_on_keys
from clickloom.sources import files
from clickloom.sources.tables import open_table, publish_table

BATCH = "_batch"


class BatchTable:
    """A directory with one published table per batch. Supports a single writer at a time.

    A batch contains only inserted and updated rows; if the table has ``keys``, reads return the latest row
    per key. Rewriting an existing batch ID is a no-op, which gives exactly-once semantics across restarts.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return [
            int(name) for name in files.list_names(self.spark, f"{self.path}/batches")
        ]

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return files.exists(self.spark, self._folder("batches", batch_id))

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, or 0 if there is none."""
        return max(self.batches(), default=-1) + 1

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, unless ``batch_id`` is already committed."""
        if not self.has_batch(batch_id):
            publish_table(
                df.withColumn(BATCH, lit(batch_id).cast("long")),
                self._folder("batches", batch_id),
            )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Return the rows inserted or updated by a batch."""
        return open_table(self.spark, self._folder("batches", batch_id)).drop(BATCH)

    def history(self) -> DataFrame:
        """Return the stored rows with their batch ID, including those superseded since the last compaction."""
        return open_table(self.spark, *self._live_folders())

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self._current(*self._live_folders()).drop(BATCH)

    def compact(self, since: int = 0) -> None:
        """Compact the batches from ``since`` onward into a snapshot, so readers scan fewer files and rows."""
        path = f"{self._folder('snapshots', self.next_batch() - 1)}-since-{since:010d}"
        if not files.exists(self.spark, path):
            publish_table(self._current(*self._live_folders(since)), path)

    def _current(self, base_path: str, *delta_paths: str) -> DataFrame:
        if not self.keys or not delta_paths:
            return open_table(self.spark, base_path, *delta_paths)
        # The base directory holds most of the data, so only anti-join it and limit the window ranking to the changes.
        changes_df = open_table(self.spark, *delta_paths)
        recency_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc(BATCH))
        )
        latest_df = (
            changes_df.withColumn("_age", recency_rank)
            .filter(col("_age") == 1)
            .drop("_age")
        )
        unchanged_df = join_on_keys(
            open_table(self.spark, base_path),
            changes_df.select(*self.keys),
            self.keys,
            "left_anti",
        )
        return latest_df.unionByName(unchanged_df)

    def _live_folders(self, since: int = 0) -> list[str]:
        """Return the directories covering the batches from ``since`` onward, oldest first.

        Works backward from the latest batch, preferring the snapshot that covers the most batches at each step.
        """
        snapshots = {}
        for name in files.list_names(self.spark, f"{self.path}/snapshots"):
            last_id, _, first_id = name.partition("-since-")
            if int(first_id or 0) >= since:
                snapshots.setdefault(
                    int(last_id), (int(first_id or 0), f"{self.path}/snapshots/{name}")
                )
        paths, min_covered_id = [], math.inf
        for batch_id in reversed(self.batches()):
            if since <= batch_id < min_covered_id:
                min_covered_id, path = snapshots.get(
                    batch_id, (batch_id, self._folder("batches", batch_id))
                )
                paths.append(path)
        if not paths:
            raise FileNotFoundError(f"{self.path} holds no batch yet")
        return paths[::-1]

    def _folder(self, subdir: str, batch_id: int) -> str:
        return f"{self.path}/{subdir}/{batch_id:010d}"
