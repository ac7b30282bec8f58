"""Parquet tables and CSV exports.

Output is written to a hidden staging path and renamed once it is complete, so a path either holds a complete
result or does not exist. Nothing is ever overwritten or deleted. Like Spark's streaming checkpoints,
this requires a file system with atomic folder renames.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickloom.functions.columns import quote_identifier
from clickloom.runtime import parallelism
from clickloom.schema import LABEL, SUBMISSION_ID
from clickloom.sources import files

_METADATA_FILE = "_table.json"

# Spark numbers part files with five digits; beyond that, file name order would no longer match row order.
_MAX_ORDERED_FILES = 99_999


class BucketSpec(NamedTuple):
    """Bucket count and column. Tables with the same spec can be joined on that column without a shuffle."""

    number: int
    column: str


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the input table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def publish_table(
    df: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    buckets: BucketSpec | None = None,
    notes: Mapping[str, Any] | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write a new Parquet table with its schema and table properties (``notes``), and return the stored table."""
    spark = df.sparkSession
    if buckets and partition_by:
        raise ValueError("a table is either partitioned or bucketed")

    def write(folder: str) -> None:
        options = {"compression": compression} if compression else {}
        if buckets:
            with _temporary_table_name(spark) as name:
                writer = (
                    df.repartition(*buckets)
                    .write.bucketBy(*buckets)
                    .sortBy(buckets.column)
                )
                writer.saveAsTable(
                    name,
                    format="parquet",
                    path=files.qualify_path(spark, folder),
                    **options,
                )
        else:
            df.write.partitionBy(*partition_by).parquet(folder, **options)
        metadata = {
            "schema": df.schema.toNullable().jsonValue(),
            "buckets": buckets,
            "notes": dict(notes or {}),
        }
        files.write_json(spark, f"{folder}/{_METADATA_FILE}", metadata)

    _write_atomically(spark, path, write)
    return open_table(spark, path)


def publish_if_absent(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    *,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return the table at ``path``, building and publishing it only if it does not exist yet."""
    if files.exists(spark, path):
        return open_table(spark, path)
    return publish_table(build(), path, partition_by=partition_by)


def publish_sorted(df: DataFrame, path: str, *sort_cols: str) -> DataFrame:
    """Write a table that is globally sorted by ``sort_cols`` when its files are read in name order."""
    file_count = min(parallelism(df.sparkSession), _MAX_ORDERED_FILES)
    return publish_table(
        df.repartitionByRange(file_count, *sort_cols).sortWithinPartitions(*sort_cols),
        path,
    )


def open_table(spark: SparkSession, path: str, *additional_paths: str) -> DataFrame:
    """Read one published table, or several with the same schema."""
    metadata = files.read_json(spark, f"{path}/{_METADATA_FILE}")
    schema = StructType.fromJson(metadata["schema"])
    if additional_paths or not metadata["buckets"]:
        return spark.read.schema(schema).parquet(path, *additional_paths).to(schema)
    num_buckets, bucket_col = metadata["buckets"]
    location = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as name:
        bucket_clause = (
            f"CLUSTERED BY ({quote_identifier(bucket_col)}) INTO {num_buckets} BUCKETS"
        )
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {bucket_clause} LOCATION '{location}'"
        )
        return spark.table(name)


def read_table_properties(spark: SparkSession, path: str) -> dict[str, Any]:
    """Return the properties (``notes``) that a table was published with."""
    return files.read_json(spark, f"{path}/{_METADATA_FILE}")["notes"]


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a new folder of CSV files, each with a header, and return the rows as read back from it."""
    spark = df.sparkSession
    _write_atomically(
        spark, path, lambda folder: df.write.csv(folder, header=True, escape='"')
    )
    return spark.read.csv(path, schema=df.schema, header=True, escape='"')


def write_submission(
    scored_df: DataFrame, path: str, probability_col: str = LABEL
) -> DataFrame:
    """Export ``click_id,is_attributed``, the second being the download probability."""
    return export_csv(
        scored_df.select(SUBMISSION_ID, scored_df[probability_col].alias(LABEL)), path
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing through its catalog. The table is external, so dropping it keeps the files.
    """
    name = f"clickloom_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _write_atomically(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    if files.exists(spark, path):
        raise FileExistsError(path)
    staging_path = files.staging_path(path)
    write(staging_path)
    files.rename(spark, staging_path, path)
