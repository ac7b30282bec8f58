"""DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    make_valid_utf8,
    row_number,
    shiftright,
    xxhash64,
)

from clickloom.operators.copies import deduplicate_by_id
from clickloom.runtime import parallelism


def sanitize_text(column: str = "text") -> Column:
    """Return a text column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and sanitized ``text`` for every row, for operators that process rows independently."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and deduplicate by id, keeping the row with the greatest text."""
    return deduplicate_by_id(
        docs.filter(isnotnull("doc_id")), "doc_id", greatest="text"
    )


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` after ``deduplicate_documents``, for operators that work across documents."""
    return select_texts(deduplicate_documents(docs.select("doc_id", "text")))


def add_row_numbers(
    df: DataFrame,
    name: str,
    keys: Sequence[str],
    id_cols: Sequence[str],
    highest_first: Sequence[str] = (),
) -> DataFrame:
    """Number each key's rows consecutively from 0, by ``highest_first`` descending, then by a hash of ``id_cols``.

    To handle skew, each key is split into hash ranges, and only their row counts are combined to compute offsets.
    The result does not depend on the number of ranges. ``df`` is read twice.
    """
    range_bits = parallelism(df.sparkSession).bit_length()
    id_hash = xxhash64(lit(name), *id_cols)
    bucket_cols = [*keys, *highest_first, "_range"]
    bucketed = df.withColumn("_range", shiftright(id_hash, 64 - range_bits))
    offset_window = Window.partitionBy(*keys).orderBy(
        *map(desc, highest_first), "_range"
    )
    offset = F.sum("count").over(offset_window) - col("count")
    offsets = (
        bucketed.groupBy(*bucket_cols)
        .count()
        .select(*bucket_cols, offset.alias("_before"))
    )
    row_in_bucket = row_number().over(
        Window.partitionBy(*bucket_cols).orderBy(id_hash, *id_cols)
    )
    return bucketed.join(offsets, bucket_cols).select(
        *df.columns, (col("_before") + row_in_bucket - 1).alias(name)
    )
