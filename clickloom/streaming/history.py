"""Persistent state for streaming jobs, partitioned so that each batch reads only the partitions it needs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.runtime import Transform
from clickloom.sources import files

MAX_FOLDERS_PER_PARTITION = 8

_PART, _WHOLE = "part", "-whole"


class PartitionedHistory:
    """Stores rows in one folder per partition value (an integer, such as a time period) and batch.

    A batch that would give a partition more than ``MAX_FOLDERS_PER_PARTITION`` live folders compacts it instead,
    rewriting the full partition with ``merge`` applied. A batch reads only earlier batches, so retries are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_expr: Column,
        merge: Transform = lambda df: df,
    ) -> None:
        self._spark = spark
        self._path = path
        self._partition = partition_expr
        self._merge = merge

    def partitions_of(self, df: DataFrame) -> dict[int, int]:
        """Return the row count for each non-null partition value in ``df``."""
        return dict(
            df.filter(self._partition.isNotNull())
            .groupBy(self._partition)
            .count()
            .collect()
        )

    def before(
        self, batch_id: int, partitions: Iterable[int], template_df: DataFrame
    ) -> DataFrame:
        """Read the rows that earlier batches wrote to ``partitions``, using the schema of ``template_df``."""
        folders = [
            folder
            for partition in partitions
            for folder in self._live_folders(partition, batch_id)
        ]
        return (
            template_df.sparkSession.read.schema(template_df.schema).parquet(*folders)
            if folders
            else template_df.limit(0)
        )

    def add(self, df: DataFrame, batch_id: int, partitions: Iterable[int]) -> None:
        """Write a batch whose rows belong to ``partitions``, compacting any partition at the folder limit."""
        partitions_to_compact = [
            partition
            for partition in partitions
            if len(self._live_folders(partition, batch_id)) >= MAX_FOLDERS_PER_PARTITION
        ]
        if partitions_to_compact:
            df = self._merge(
                df.unionByName(self.before(batch_id, partitions_to_compact, df))
            )
        partitioned_df = df.withColumn(_PART, self._partition).filter(
            col(_PART).isNotNull()
        )
        with files.temporary_folder(self._spark, self._path) as temp_dir:
            staging_path = f"{temp_dir}/batch"
            partitioned_df.hint("rebalance", _PART).write.partitionBy(_PART).parquet(
                staging_path
            )
            for name in files.list_names(self._spark, staging_path):
                partition = int(name.partition("=")[2])
                folder = f"{self._path}/{partition}/{batch_id:010d}{_WHOLE if partition in partitions_to_compact else ''}"
                if not files.exists(self._spark, folder):
                    files.rename(self._spark, f"{staging_path}/{name}", folder)

    def _live_folders(self, partition: int, batch_id: int) -> list[str]:
        names = [
            name
            for name in files.list_names(self._spark, f"{self._path}/{partition}")
            if name < f"{batch_id:010d}"
        ]
        last_compaction_index = max(
            (index for index, name in enumerate(names) if name.endswith(_WHOLE)),
            default=0,
        )
        return [
            f"{self._path}/{partition}/{name}" for name in names[last_compaction_index:]
        ]
