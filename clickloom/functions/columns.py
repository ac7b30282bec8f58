"""General-purpose column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, isnan, lit, pmod, when


def quote_identifier(name: str) -> str:
    """Quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col(quote_identifier(name))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum columns from left to right."""
    return reduce(operator.add, columns)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR."""
    return reduce(operator.or_, conditions)


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def floor_to(value: Column, step: int) -> Column:
    """Round an integer column down to a multiple of ``step``."""
    return value - pmod(value, lit(step))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return when(~isnan(value), value)


def valid_probability(score: Column) -> Column:
    """Return the score if it is in [0, 1], or null for any other value, including NaN."""
    return when(score.between(0.0, 1.0), score)
