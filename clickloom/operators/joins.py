"""Join a per-key summary of any size back to the source rows, handling key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from clickloom.functions.columns import sum_columns, all_of, named
from clickloom.operators.slices import plan_slices
from clickloom.runtime import Transform, materialize

# Session setting: the largest summary, in bytes of row data, that is broadcast.
BROADCAST_BYTES_SETTING = "spark.clickloom.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

_WORD_BYTES = 8
_FIXED_WIDTH = (BooleanType, DateType, NumericType, TimestampType)
_SALT = "_salt"


def join_on_keys(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns of ``left_df`` only."""
    key_aliases = {key: f"_other_key{index}" for index, key in enumerate(keys)}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    return left_df.join(right_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def lookup(
    source_df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    *,
    how: str = "left",
    most_rows: int | None = None,
) -> Transform:
    """Build a transform that joins the rows of ``source_df`` to a ``summary_df`` with at most one row per key.

    The summary is broadcast only if it is known to be small, either from the upper bound ``most_rows`` or by
    materializing and measuring it. This avoids shuffling the source. Otherwise hot keys are salted by the
    hash of ``id_cols``, and only their summary rows are replicated, once per salt.
    """
    budget_bytes = _get_broadcast_budget(source_df.sparkSession)
    if not _fits_broadcast_budget(summary_df, most_rows, budget_bytes):
        summary_df = materialize(summary_df)
        size_bytes = _measure_bytes(summary_df)
        if size_bytes > budget_bytes:
            # A hash join saves two sorts but cannot spill, so each partition of the summary must be small.
            num_partitions = int(
                source_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            return _salted_join(
                source_df,
                summary_df,
                keys,
                id_cols,
                how,
                (
                    "shuffle_hash"
                    if size_bytes <= num_partitions * budget_bytes
                    else "merge"
                ),
            )
    return lambda df: join_on_keys(df, broadcast(summary_df), keys, how)


def max_broadcast_rows(spark: SparkSession, num_columns: int) -> int:
    """Return how many rows of ``num_columns`` numeric columns fit the broadcast budget."""
    return _get_broadcast_budget(spark) // (_WORD_BYTES * (1 + num_columns))


def _get_broadcast_budget(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def _salted_join(
    source_df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    how: str,
    join_hint: str,
) -> Transform:
    id_hash = [xxhash64(*id_cols)]
    slices = plan_slices(source_df, keys, id_hash)
    if not slices:
        return lambda df: join_on_keys(df, summary_df.hint(join_hint), keys, how)
    for name, bound in (("_first_salt", -(2**63)), ("_last_salt", 2**63 - 1)):
        summary_df = slices.assign(summary_df, [lit(bound)], name)
    salts = explode(sequence("_first_salt", "_last_salt"))
    replicated_df = (
        summary_df.withColumn(_SALT, salts)
        .drop("_first_salt", "_last_salt")
        .hint(join_hint)
    )
    return lambda df: join_on_keys(
        slices.assign(df, id_hash, _SALT), replicated_df, [*keys, _SALT], how
    ).drop(_SALT)


def _fits_broadcast_budget(
    summary_df: DataFrame, most_rows: int | None, budget_bytes: int
) -> bool:
    if most_rows is None or _variable_width_columns(summary_df):
        return False
    return most_rows * _fixed_row_bytes(summary_df) <= budget_bytes


def _measure_bytes(summary_df: DataFrame) -> int:
    lengths = (
        octet_length(named(name).cast("string"))
        for name in _variable_width_columns(summary_df)
    )
    row_bytes = sum_columns(
        [lit(_fixed_row_bytes(summary_df)), *map(zeroifnull, lengths)]
    )
    return summary_df.agg(F.sum(row_bytes)).first()[0] or 0


def _fixed_row_bytes(summary_df: DataFrame) -> int:
    return _WORD_BYTES * (1 + len(summary_df.columns))


def _variable_width_columns(summary_df: DataFrame) -> list[str]:
    return [
        field.name
        for field in summary_df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH)
    ]
