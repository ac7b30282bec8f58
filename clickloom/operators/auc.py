"""Area under the ROC curve: the fraction of positive-negative pairs ranked correctly, with ties counting as half."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    isnan,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    try_divide,
    when,
    zeroifnull,
)

from clickloom.functions.columns import nan_to_null
from clickloom.operators.running import PRECEDING_FRAME
from clickloom.runtime import estimate_task_count
from clickloom.schema import LABEL

# Pair counts overflow 64 bits long before row counts do.
_PAIR_COUNT_TYPE = "decimal(38,0)"
# Score rows are narrow and sorted only once, so this many use as much memory as one event row.
_SCORES_PER_ROW = 4


def grouped_auc(
    counts: DataFrame, keys: Sequence[str], row_count: int = 0
) -> DataFrame:
    """Return the exact AUC per key from rows of ``score``, ``positives`` and ``negatives``.

    Counts are aggregated by score and then range-partitioned. Pairs within a partition are counted locally,
    and cross-partition pairs are derived from the partition totals. The AUC is null if a class is absent.
    Pass ``row_count`` if most scores are distinct, so that task count rather than task size scales with the data.
    """
    totals = [
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
    ]
    positives = col("positives").cast(_PAIR_COUNT_TYPE)

    def sum_preceding_negatives(
        partition_cols: Sequence[str], order_col: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(*PRECEDING_FRAME)
        )
        return zeroifnull(F.sum("negatives").over(window))

    score_keys = [*keys, "score"]
    range_id = spark_partition_id()
    if task_count := estimate_task_count(
        counts.sparkSession, row_count // _SCORES_PER_ROW
    ):
        # Salt by input partition and pre-aggregate, so that no task receives all rows of a frequent score.
        salted = counts.withColumn("_origin", spark_partition_id()).repartition(
            task_count, *score_keys, "_origin"
        )
        partial_counts = (
            salted.groupBy(*score_keys, "_origin")
            .agg(*totals)
            .repartitionByRange(task_count, *score_keys)
        )
        ranged = partial_counts.withColumn("_range", range_id).repartitionById(
            task_count, "_range"
        )
        ranged = ranged.groupBy(*score_keys, "_range").agg(*totals)
    else:
        ranged = (
            counts.groupBy(*score_keys)
            .agg(*totals)
            .repartitionByRange(*score_keys)
            .withColumn("_range", range_id)
        )
    range_totals = (
        ranged.withColumn("_below", sum_preceding_negatives([*keys, "_range"], "score"))
        .groupBy(*keys, "_range")
        .agg(
            *totals,
            F.sum(positives * (2 * col("_below") + col("negatives"))).alias(
                "_half_wins"
            ),
        )
    )
    key_totals = (
        range_totals.withColumn("_below", sum_preceding_negatives(keys, "_range"))
        .groupBy(*keys)
        .agg(
            *totals,
            F.sum(col("_half_wins") + positives * 2 * col("_below")).alias(
                "_half_wins"
            ),
        )
    )
    auc = auc_from_half_wins(col("_half_wins"), col("positives"), col("negatives"))
    return key_totals.select(*keys, "positives", "negatives", auc.alias("auc"))


def auc_from_half_wins(
    half_wins: Column, positives: Column, negatives: Column
) -> Column:
    """Return the AUC from ``half_wins``, twice the Mann-Whitney U: 2 per correctly ranked pair and 1 per tie."""
    return try_divide(
        half_wins.cast("double"),
        (positives.cast(_PAIR_COUNT_TYPE) * 2 * negatives).cast("double"),
    )


def roc_auc(
    rows: DataFrame,
    scores: Mapping[str, Column],
    label: str = LABEL,
    *,
    few_values: bool = False,
) -> DataFrame:
    """Return one row per ``score_name`` with its exact AUC, ignoring rows where that score or the label is missing.

    Set ``few_values`` for low-cardinality scores, such as codes and bins, to aggregate them before any shuffle.
    """
    row_count = (
        0 if few_values else len(scores) * rows.filter(col(label).isNotNull()).count()
    )
    values = array(*(nan_to_null(score.cast("double")) for score in scores.values()))
    counts = (
        rows.filter(col(label).isNotNull())
        .select(
            posexplode(values).alias("_index", "score"),
            col(label).cast("long").alias("positives"),
            (~col(label)).cast("long").alias("negatives"),
        )
        .filter(col("score").isNotNull())
    )
    # A zero-count placeholder keeps each score in the result even if it has no non-null values.
    placeholders = rows.sparkSession.range(0, len(scores), 1, 1).selectExpr(
        "int(id)", "0D", "0L", "0L"
    )
    result = grouped_auc(counts.union(placeholders), ["_index"], row_count)
    return result.select(
        lit(list(scores))[col("_index")].alias("score_name"),
        "positives",
        "negatives",
        "auc",
    )


def approximate_auc(
    rows: DataFrame,
    scores: Mapping[str, Column],
    label: str = LABEL,
    tolerance: float = 0.002,
) -> DataFrame:
    """Approximate ``roc_auc`` to within ``tolerance``, shuffling only a fixed number of bins per task.

    Bin edges are quantiles of the positives' scores, and each quantile value gets its own bin. Only pairs
    within the same open interval contribute error, 0.5 each, and an open interval holds at most
    ``2 * tolerance`` of the positives, regardless of ties or skew in the scores.
    """
    score_cols = [f"_score{index}" for index in range(len(scores))]
    bin_cols = [f"_bin{index}" for index in range(len(scores))]
    values = (
        coalesce(score.cast("double") + 0.0, lit(math.nan)) for score in scores.values()
    )
    labelled_df = rows.filter(col(label).isNotNull()).withColumns(
        dict(zip(score_cols, values))
    )

    steps = math.ceil(1 / (1.5 * tolerance))
    levels = expr(
        f"array({', '.join(f'{step / steps}D' for step in range(steps + 1))})"
    )
    sketches = (
        percentile_approx(nan_to_null(col(name)), levels, math.ceil(5 / tolerance))
        for name in score_cols
    )
    quantiles = labelled_df.filter(col(label)).agg(*sketches).first()

    splits = [_bin_edges(score_quantiles or []) for score_quantiles in quantiles]
    bucketizer = Bucketizer(
        splitsArray=splits,
        inputCols=score_cols,
        outputCols=bin_cols,
        handleInvalid="keep",
    )
    bins = (
        when(~isnan(score_col), col(bin_col))
        for score_col, bin_col in zip(score_cols, bin_cols)
    )
    return roc_auc(
        bucketizer.transform(labelled_df),
        dict(zip(scores, bins)),
        label,
        few_values=True,
    )


def _bin_edges(quantiles: Sequence[float]) -> list[float]:
    upper_edges = (math.nextafter(value, math.inf) for value in quantiles)
    return sorted({-math.inf, 0.0, *quantiles, *upper_edges, math.inf})
