"""Click counts in short time bins, and the periodicity score derived from them.

Events are aggregated before sorting, so a series never has more rows than its bucket has bins,
regardless of the key's click volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lead,
    row_number,
    sequence,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from clickloom.functions.batches import SPAN
from clickloom.functions.clock import bin_number, bucket_start
from clickloom.functions.fourier import spreads_of_runs
from clickloom.operators.definitions import SpectralSpread
from clickloom.operators.event_log import EventLog
from clickloom.operators.groups import join_back
from clickloom.operators.running import UNBOUNDED_FRAME
from clickloom.runtime import Transform

BUCKET = "bucket_start"


def count_clicks_per_bin(log: EventLog, keys: Sequence[str], minutes: int) -> DataFrame:
    """Count the ``clicks`` per key, bucket of ``minutes`` and ``bin_no``."""
    event_time = col(log.time)
    return (
        log.rows.filter(event_time.isNotNull())
        .groupBy(
            *keys,
            bucket_start(event_time, minutes).alias(BUCKET),
            bin_number(event_time, minutes).alias("bin_no"),
        )
        .agg(count("*").alias("clicks"))
    )


def normalized_bins(log: EventLog, keys: Sequence[str], minutes: int) -> DataFrame:
    """Return every bin from a bucket's first to last non-empty one, zero-filled, mean-centred and peak-normalized."""
    window = Window.partitionBy(*keys, BUCKET).orderBy("bin_no")
    series_window = window.rowsBetween(*UNBOUNDED_FRAME)
    bin_no = col("bin_no")
    window_cols = {
        "size": F.max(bin_no).over(series_window)
        - F.min(bin_no).over(series_window)
        + 1,
        "total": F.sum("clicks").over(series_window),
        "peak": F.max("clicks").over(series_window),
        "empty_until": coalesce(lead(bin_no).over(window) - 1, bin_no),
    }
    bins_df = (
        count_clicks_per_bin(log, keys, minutes)
        .withColumns(window_cols)
        .withColumn("filled", explode(sequence(bin_no, "empty_until")))
        .withColumn("clicks", when(col("filled") == bin_no, col("clicks")).otherwise(0))
    )
    # Both deviations from the mean are multiplied by the series length, so they remain exact integers.
    deviation, peak_deviation = (
        col("size") * col(count_col) - col("total") for count_col in ("clicks", "peak")
    )
    normalized = (
        when(deviation == 0, 0.0)
        .otherwise(deviation / peak_deviation)
        .alias("normalized")
    )
    return bins_df.select(
        *keys, BUCKET, col("filled").cast("int").alias("bin_no"), "clicks", normalized
    )


def compute_spectral_spreads(bins_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the total ``clicks`` and the spectral ``spread`` per key and bucket, given its non-empty bins."""
    window = Window.partitionBy(*keys, BUCKET).orderBy("bin_no")
    window_cols = {
        SPAN: row_number().over(window),
        "_total": F.sum("clicks").over(window.rowsBetween(*UNBOUNDED_FRAME)),
    }
    series_df = bins_df.withColumns(window_cols).sortWithinPartitions(
        *keys, BUCKET, "bin_no"
    )
    scored_df = series_df.mapInArrow(
        spreads_of_runs,
        StructType([*series_df.schema, StructField("spread", IntegerType())]),
    )
    return scored_df.select(*keys, BUCKET, col("_total").alias("clicks"), "spread")


def spread_feature(log: EventLog, name: str, feature: SpectralSpread) -> Transform:
    """Build a transform that adds the spectral spread for each event's key and time bucket."""
    event_time = col(log.time)
    bucket_cols = {BUCKET: bucket_start(event_time, feature.minutes)}
    # Most series are flat and score 0; filtering them out keeps the lookup table small.
    spreads_df = compute_spectral_spreads(
        count_clicks_per_bin(log, feature.keys, feature.minutes), feature.keys
    )
    spreads_df = spreads_df.filter(col("spread") > 0).drop("clicks")
    add_spread = join_back(
        log.with_columns(bucket_cols),
        spreads_df.withColumnRenamed("spread", name),
        [*feature.keys, BUCKET],
    )
    filled_spread = when(event_time.isNotNull(), zeroifnull(name))
    return (
        lambda df: add_spread(df.withColumns(bucket_cols))
        .withColumn(name, filled_spread)
        .drop(BUCKET)
    )
