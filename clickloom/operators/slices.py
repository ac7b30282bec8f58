"""Mitigate data skew by range-partitioning hot keys into evenly sized slices.

A window sends all rows of a key to one task. Operators therefore partition by key *and slice*, where
a slice is a contiguous range of the key's rows in window order, and exchange only summaries between
slices. Boundaries are sampled from the data and include the tie-breaking columns, so traffic bursts and
rows with identical timestamps can also be split. Boundaries affect load balancing but never results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    from_json,
    get,
    lit,
    posexplode,
    struct,
    to_json,
    when,
)

from clickloom.functions.columns import indicator, quote_identifier
from clickloom.runtime import parallelism, estimate_task_count
from clickloom.schema import DEFAULT_SEED

SLICE = "_slice"

# Session config that sets the rows per slice instead of deriving it from the table size.
SLICE_ROWS_SETTING = "spark.clickloom.sliceRows"

# Limit on slice boundaries per table, which bounds all per-slice data that is collected or broadcast.
MAX_SLICES = 100_000

# At the minimum size, sorting in one task is faster than running the extra stages needed for slicing.
_FEWEST_ROWS, _MOST_ROWS = 100_000, 150_000
_SLICES_PER_TASK = 4
_SAMPLE_PER_SLICE = 32


@dataclass(frozen=True)
class SlicePlan:
    """Slice boundaries for a table's hot keys, stored as binary search tree levels. Falsy if no key needs splitting.

    ``tasks`` is the number of tasks the table needs, or ``None`` to let Spark decide.
    """

    keys: tuple[str, ...]
    hot_fingerprints: tuple[int, ...] = ()
    levels: tuple[Column, ...] = ()
    tasks: int | None = None

    def __bool__(self) -> bool:
        return bool(self.levels)

    @property
    def is_hot(self) -> Column:
        """Whether the row's key is split into slices."""
        if not self:
            return lit(False)
        hash_literals = ", ".join(f"{key_hash}L" for key_hash in self.hot_fingerprints)
        return expr(f"{_key_hash_sql(self.keys)} IN ({hash_literals})")

    def assign(
        self, df: DataFrame, order_by: Sequence[Column], name: str = SLICE
    ) -> DataFrame:
        """Add the slice ID for each row's key and ``order_by`` position; IDs increase by one at each boundary."""
        if not self:
            return df.withColumn(name, lit(0))
        # The generators before and after the binary search are optimizer barriers. Without them, Spark would push
        # it into every upstream union branch and inline it into downstream filters, doubling its size per level.
        search_start = posexplode(
            array(when(self.is_hot, _position(self.keys, order_by)))
        )
        df = df.select("*", search_start.alias("_node", "_position"))
        node = col("_node")
        position = col("_position")
        for level in self.levels:
            df = df.withColumn(
                "_node", 2 * node + indicator(get(level, node) <= position)
            )
        return df.withColumn(name, explode(array(node))).drop("_position", "_node")

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition ``assign`` output to bound task size. Windows by key and slice then need no further shuffle."""
        partition_cols = (*self.keys, SLICE) if self else self.keys
        return (
            df.repartition(self.tasks, *partition_cols)
            if self.tasks and partition_cols
            else df
        )


def plan_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    row_count: int | None = None,
    *,
    echoes: Sequence[Sequence[Column]] = (),
    stretch: int = 1,
) -> SlicePlan:
    """Sample ``df`` and compute slice boundaries for every key that exceeds the target slice size.

    ``order_by`` sorts ascending with nulls first; pass timestamps as numbers. ``echoes`` lists additional
    positions at which each row is processed, such as when it leaves a window frame. ``stretch`` multiplies
    the slice size. The sample stays on the executors; only the boundaries are collected.
    """
    keys = tuple(keys)
    row_count = df.count() if row_count is None else row_count
    slice_size = stretch * _target_slice_rows(df.sparkSession, row_count)
    num_tasks = estimate_task_count(df.sparkSession, row_count)
    if row_count <= slice_size:
        return SlicePlan(keys, tasks=num_tasks)

    samples_per_slice = min(slice_size, _SAMPLE_PER_SLICE)
    positions = array(*(_position(keys, columns) for columns in (order_by, *echoes)))
    sample_df = df.sample(samples_per_slice / slice_size, DEFAULT_SEED).select(
        explode(positions).alias("position")
    )
    row_number = F.row_number().over(
        Window.partitionBy("position.key").orderBy("position")
    )
    boundary_rows = (
        sample_df.withColumn("place", row_number)
        .filter(col("place") % (samples_per_slice * (1 + len(echoes))) == 0)
        .select("position.key", "place", to_json("position").alias("text"))
        .collect()
    )
    bounds = list(dict.fromkeys(row.text for row in sorted(boundary_rows)))
    strides = (2**bit for bit in reversed(range(len(bounds).bit_length())))
    level_type = f"array<{sample_df.dtypes[0][1]}>"
    levels = (
        from_json(lit(f"[{','.join(bounds[stride - 1 :: 2 * stride])}]"), level_type)
        for stride in strides
    )
    return SlicePlan(
        keys,
        tuple(sorted({row.key for row in boundary_rows})),
        tuple(levels),
        num_tasks,
    )


def _target_slice_rows(spark: SparkSession, row_count: int) -> int:
    slice_size = spark.conf.get(SLICE_ROWS_SETTING, None)
    if slice_size is None:
        balanced_size = row_count // (_SLICES_PER_TASK * parallelism(spark))
        slice_size = min(max(balanced_size, _FEWEST_ROWS), _MOST_ROWS)
    return max(int(slice_size), row_count // MAX_SLICES + 1)


def _key_hash_sql(keys: Sequence[str]) -> str:
    """Return a SQL expression that hashes the key. Colliding keys share boundaries but not window partitions."""
    return f"xxhash64(0{''.join(f', {quote_identifier(key)}, isnull({quote_identifier(key)})' for key in keys)})"


def _position(keys: Sequence[str], order_by: Sequence[Column]) -> Column:
    fields = (column.alias(f"order{index}") for index, column in enumerate(order_by))
    return struct(expr(_key_hash_sql(keys)).alias("key"), *fields)
