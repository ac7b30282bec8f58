"""Feature drift between two tables, measured by the exact two-sample Kolmogorov-Smirnov distance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, struct, try_divide, when

from clickloom.functions.columns import named
from clickloom.operators.running import (
    UNBOUNDED_FRAME,
    RunningAggregate,
    with_running_aggregates,
)
from clickloom.runtime import materialize

_SIDES = ("train", "test")
# The product of two row counts can overflow 64 bits.
_EXACT_COUNT_TYPE = "decimal(19,0)"


def feature_drift(
    train_df: DataFrame, test_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return one row of drift statistics per numeric feature.

    ``distance`` is the maximum absolute difference between the train and test empirical CDFs, and ``at_value``
    is the smallest value where it occurs; both are null if either side has no values. ``unseen`` counts the test
    rows whose value is absent from the training data. Value counts are computed in a single pass over each table.
    """
    values = posexplode(array(*map(named, features))).alias("index", "value")
    flags = [
        [lit(int(side == source)).alias(side) for side in _SIDES] for source in _SIDES
    ]
    combined = train_df.select(values, *flags[0]).union(
        test_df.select(values, *flags[1])
    )
    # A zero-count placeholder keeps each feature in the result even if both tables are empty.
    padding = train_df.sparkSession.range(0, len(features), 1, 1).selectExpr(
        "int(id)", "NULL", "0", "0"
    )
    counts = materialize(
        combined.union(padding)
        .groupBy("index", "value")
        .agg(*(F.sum(s).alias(s) for s in _SIDES))
    )

    has_value = col("value").isNotNull()
    non_null_counts = {side: when(has_value, col(side)).otherwise(0) for side in _SIDES}
    aggregates = {
        f"{side}_through": RunningAggregate("sum", non_null_counts[side])
        for side in _SIDES
    }
    aggregates |= {
        f"{side}_values": RunningAggregate(
            "sum", non_null_counts[side], UNBOUNDED_FRAME
        )
        for side in _SIDES
    }
    train_cumsum, test_cumsum, train_total, test_total = (
        col(name).cast(_EXACT_COUNT_TYPE) for name in aggregates
    )
    scaled_cdf_diff = F.abs(train_cumsum * test_total - test_cumsum * train_total)
    is_comparable = has_value & (train_total > 0) & (test_total > 0)
    summary = (
        with_running_aggregates(counts, ["index"], [col("value")], aggregates)
        .groupBy("index")
        .agg(
            *(F.sum(non_null_counts[side]).alias(f"{side}_values") for side in _SIDES),
            *(
                F.sum(col(side) - non_null_counts[side]).alias(f"{side}_nulls")
                for side in _SIDES
            ),
            F.min(
                when(is_comparable, struct((-scaled_cdf_diff).alias("lead"), "value"))
            ).alias("widest"),
            F.sum(when(col("train") == 0, non_null_counts["test"]).otherwise(0)).alias(
                "unseen"
            ),
        )
    )
    return summary.select(
        lit(list(features))[col("index")].alias("feature"),
        *(f"{side}_{kind}" for kind in ("values", "nulls") for side in _SIDES),
        try_divide(F.abs("widest.lead").cast("double"), train_total * test_total).alias(
            "distance"
        ),
        col("widest.value").alias("at_value"),
        "unseen",
    )
