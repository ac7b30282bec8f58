"""Cheap approximate statistics from Spark's mergeable sketches, for exploring very large logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    percentile_approx,
    when,
    xxhash64,
)

from clickloom.functions.columns import all_of
from clickloom.operators.definitions import ClickGap
from clickloom.operators.event_log import EventLog
from clickloom.operators.features import add_features

# 2^13 HyperLogLog registers give a standard error of about 1.2%; the quantile rank error is at most 1/5000.
_REGISTER_BITS = 13
_QUANTILE_ACCURACY = 5_000


def approximate_distinct(*columns: str) -> Column:
    """Estimate the number of distinct combinations in which no column is null."""
    key_hash = when(all_of(map(isnotnull, columns)), xxhash64(*columns))
    return hll_sketch_estimate(hll_sketch_agg(key_hash, _REGISTER_BITS))


def gap_quantiles(
    log: EventLog, keys: Sequence[str], by: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Count the gaps between consecutive events with the same ``keys`` and estimate quantiles per ``by`` group."""
    gaps = add_features(log, {"gap": ClickGap(keys, 1, encoded=False)}).filter(
        col("gap").isNotNull()
    )
    estimates = percentile_approx(
        "gap", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    quantiles = (
        estimates[index].alias(f"p{percent}") for index, percent in enumerate(percents)
    )
    return gaps.groupBy(*by).agg(count("*").alias("gaps"), *quantiles)


def heavy_hitters(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return the values that make up at least ``min_support`` of the column's non-null rows, with their counts.

    A frequent-items sketch yields at most ``2 / min_support`` candidates with no false negatives. Only those
    are counted, so the long tail is never shuffled.
    """
    values = df.select(column).filter(col(column).isNotNull())
    candidates = values.stat.freqItems([column], min_support / 2).first()[0]
    counts = (
        values.filter(col(column).isin(candidates))
        .groupBy(column)
        .agg(count("*").alias("clicks"))
    )
    return counts.filter(col("clicks") / values.count() >= min_support)
