"""Class balance, sampling, holdout and fold assignment jobs for the training log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.operators import sampling
from clickloom.queries.common import (
    IP_APP_CLICKS,
    IP_CLICKS,
    train_clicks,
    with_features,
)
from clickloom.schema import LABEL, LOG_POSITION
from clickloom.sources.tables import read_table


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts, the positive rate and the positive class weight that offsets the imbalance."""
    return sampling.class_counts(train_clicks(spark, data_dir))


CLASS_COUNTS_SQL = """
SELECT count(*) AS clicks, count(*) FILTER (is_attributed) AS positives,
    count(*) FILTER (NOT is_attributed) AS negatives, count(*) FILTER (is_attributed IS NULL) AS unlabelled,
    positives / nullif(positives + negatives, 0) AS positive_rate, negatives / nullif(positives, 0) AS positive_weight
FROM train_clicks"""


def downsample_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag exact downsamples for three target positive rates. An invalid rate falls back to 20%."""
    clicks = train_clicks(spark, data_dir)
    positive_rates = {"kept_20": 0.2, "kept_30": 0.3, "kept_invalid": 1.5}
    flags = sampling.downsample_flags(
        clicks, LOG_POSITION, list(positive_rates.values())
    )
    return _select_labelled(clicks, **dict(zip(positive_rates, flags)))


def approx_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a downsample with about 20% positives, avoiding the extra passes that exact sampling requires."""
    clicks = train_clicks(spark, data_dir)
    return _select_labelled(
        clicks, kept=sampling.approximate_downsample_flag(clicks, LOG_POSITION)
    )


def balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all positives and an equal number of negatives, with features computed before sampling."""
    clicks = train_clicks(spark, data_dir)
    is_sampled = sampling.downsample_flag(clicks, LOG_POSITION, share=0.5)
    sample_df = with_features(clicks, ip_app_clicks=IP_APP_CLICKS).filter(is_sampled)
    return sample_df.select(LOG_POSITION, "app", "channel", "ip_app_clicks", LABEL)


def restrict_to_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features and label of each requested training click, ignoring duplicate requests."""
    labelled_df = with_features(
        train_clicks(spark, data_dir), ip_clicks=IP_CLICKS
    ).filter(col(LABEL).isNotNull())
    sample_df = sampling.filter_by_ids(
        labelled_df, read_table(spark, data_dir, "sample_requests"), LOG_POSITION
    )
    return sample_df.select(LOG_POSITION, "app", "channel", "ip_clicks", LABEL)


RESTRICT_TO_SAMPLE_SQL = """
SELECT log_pos, app, channel, ip_clicks, is_attributed
FROM (SELECT *, count(*) OVER (PARTITION BY ip) AS ip_clicks FROM train_clicks)
WHERE is_attributed IS NOT NULL AND log_pos IN (SELECT log_pos FROM sample_requests)"""


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a deterministic 10% of each class as the holdout set."""
    clicks = train_clicks(spark, data_dir)
    return _select_labelled(
        clicks, held_out=sampling.holdout_flag(clicks, LOG_POSITION)
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled clicks to three deterministic, stratified folds."""
    clicks = train_clicks(spark, data_dir)
    return _select_labelled(clicks, fold=sampling.fold_number(clicks, LOG_POSITION))


def _select_labelled(clicks: DataFrame, **columns: Column) -> DataFrame:
    return (
        clicks.filter(col(LABEL).isNotNull())
        .select(LOG_POSITION, LABEL)
        .withColumns(columns)
    )
