"""Deduplication by id without shuffling rows whose id is unique.

Duplicate ids are detected from the id column alone, and only their rows are grouped. The wide columns of all other
rows are never shuffled, provided the set of duplicate ids is small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit, max_by, struct

from clickloom.functions.columns import named
from clickloom.operators.joins import lookup


def deduplicate_by_id(
    df: DataFrame, id_column: str, greatest: str | None = None
) -> DataFrame:
    """Keep one row per id: the one that maximizes column ``greatest`` if given, else any (for exact duplicates)."""
    dup_ids = _find_duplicate_ids(df, id_column)
    count = dup_ids.count()
    return (
        DataFrame.union(
            *_split_by_duplicate_ids(
                df, id_column, dup_ids, count, lit(False), greatest
            )
        )
        if count
        else df
    )


def split_duplicates(
    df: DataFrame, id_column: str, condition: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the unaffected rows unshuffled, and one row per id that is duplicated or matches ``condition``."""
    return _split_by_duplicate_ids(
        df,
        id_column,
        _find_duplicate_ids(df, id_column),
        df.count() // 2,
        condition,
        None,
    )


def _find_duplicate_ids(df: DataFrame, id_column: str) -> DataFrame:
    flagged_ids = df.groupBy(named(id_column).alias("id")).agg(
        (F.count("*") > 1).alias("repeated")
    )
    return flagged_ids.filter("repeated")


def _split_by_duplicate_ids(
    df: DataFrame,
    id_column: str,
    dup_ids: DataFrame,
    max_dup_ids: int,
    condition: Column,
    greatest: str | None,
) -> tuple[DataFrame, DataFrame]:
    packed_df = df.select(
        named(id_column), struct(*map(named, df.columns)), condition
    ).toDF("id", "row", "also")
    flagged_df = packed_df.transform(
        lookup(packed_df, dup_ids, ["id"], ["id"], most_rows=max_dup_ids)
    )
    needs_dedup = (col("repeated") | col("also")).eqNullSafe(True)
    selected_row = (
        max_by("row", struct(col("row")[greatest])) if greatest else first("row")
    )
    deduplicated_df = (
        flagged_df.filter(needs_dedup).groupBy("id").agg(selected_row.alias("row"))
    )
    return flagged_df.filter(~needs_dedup).select("row.*"), deduplicated_df.select(
        "row.*"
    )
