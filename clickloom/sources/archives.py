"""Read zipped click logs from a table or a directory.

An archive is valid only if it is complete, has exactly one member, passes its checksum and contains UTF-8
text. Zip streams are not splittable, so a single task decompresses each archive in constant memory. Chunks of large
archives are then repartitioned and parsed in parallel. Duplicate archives are decompressed only once.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, split
from pyspark.sql.pandas.types import from_arrow_schema

from clickloom.functions.unzip import BLOCK_SCHEMA, text_blocks
from clickloom.operators.running import with_row_numbers
from clickloom.runtime import parallelism
from clickloom.sources.click_csv import LINE_END, OVERSIZED_BYTES, chunk_payloads


def list_archives(spark: SparkSession, patterns: Mapping[str, str]) -> DataFrame:
    """List the files matching each log's glob pattern without reading them, numbered by log name and path."""

    def list_files(log_name: str, pattern: str) -> DataFrame:
        files_df = spark.read.format("binaryFile").load(pattern)
        return files_df.select(lit(log_name), "_metadata.file_path", "length").toDF(
            "log_name", "path", "bytes"
        )

    listing_df = reduce(
        DataFrame.union,
        (list_files(log_name, pattern) for log_name, pattern in patterns.items()),
    )
    return with_row_numbers(listing_df, "file_id", [col("log_name"), col("path")])


def extract_archive_chunks(archives_df: DataFrame) -> DataFrame:
    """Extract archives into chunks of lines, from either a ``payload`` column or ``list_archives`` output.

    A rejected archive produces one row with the reason in ``refusal`` and no lines.
    """

    def decompress(files_df: DataFrame) -> DataFrame:
        return files_df.mapInArrow(text_blocks, from_arrow_schema(BLOCK_SCHEMA))

    if "payload" in archives_df.columns:
        blocks_df = chunk_payloads(archives_df, decompress)
    else:
        listing_df = archives_df.repartition(
            parallelism(archives_df.sparkSession), "file_id"
        ).dropDuplicates(["file_id"])
        is_small = col("bytes") <= OVERSIZED_BYTES
        large_file_blocks_df = decompress(listing_df.where(~is_small)).repartition(
            "file_id", "first_line_no"
        )
        blocks_df = decompress(listing_df.where(is_small)).union(large_file_blocks_df)
    line_cols = {
        "header": split("header", LINE_END)[0],
        "lines": split("text", LINE_END),
    }
    return blocks_df.withColumns(line_cols).drop("text")


def get_rejected_archives(chunks_df: DataFrame) -> DataFrame:
    """Return the archives that were rejected entirely, with the rejection reason."""
    return chunks_df.where(col("refusal").isNotNull()).select(
        "file_id", "log_name", col("refusal").alias("reason")
    )
