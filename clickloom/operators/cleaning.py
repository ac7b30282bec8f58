"""Filling missing codes and downcasting integer columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from clickloom.functions.columns import sum_columns, named, indicator

# Signed integer types and their bit widths, narrowest first.
_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


def fill_missing(df: DataFrame, columns: Sequence[str], value: int = -1) -> DataFrame:
    """Replace nulls in ``columns`` with a constant and count each row's replacements in ``filled_fields``."""
    filled_fields = sum_columns(indicator(named(column).isNull()) for column in columns)
    return df.withColumn("filled_fields", filled_fields).fillna(value, list(columns))


def integer_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's range, null count and smallest lossless type in a single pass."""
    summaries = (
        struct(
            lit(column).alias("column_name"),
            F.min(named(column)).cast("bigint").alias("min_value"),
            F.max(named(column)).cast("bigint").alias("max_value"),
            count_if(named(column).isNull()).alias("null_rows"),
        )
        for column in columns
    )
    min_value = zeroifnull("min_value")
    max_value = zeroifnull("max_value")
    candidate_types = (
        when(
            (min_value >= -(2 ** (bits - 1))) & (max_value <= 2 ** (bits - 1) - 1),
            type_name,
        )
        for type_name, bits in _INTEGER_BITS.items()
    )
    ranges_df = df.agg(array(*summaries).alias("ranges")).select(inline("ranges"))
    return ranges_df.withColumn("narrow_type", coalesce(*candidate_types))


def narrow_integers(df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Downcast columns to the types in ``ranges_df``, the one-row-per-column output of ``integer_ranges``."""
    types = ranges_df.select("column_name", "narrow_type").collect()
    return df.withColumns(
        {column: named(column).cast(narrow_type) for column, narrow_type in types}
    )
