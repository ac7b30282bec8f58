"""Test that samples, holdouts and folds have exact sizes and are unbiased and reproducible."""

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, corr, rand, when

from clickloom.operators import sampling
from clickloom.queries import sampling as jobs


def labelled(spark, positives, negatives, unlabelled=3):
    label = when(col("id") < positives + negatives, col("id") < positives)
    return spark.range(positives + negatives + unlabelled).withColumn(
        "is_attributed", label
    )


def class_sizes(df):
    counts = sampling.class_counts(df).first()
    return counts.positives, counts.negatives, counts.unlabelled


@pytest.mark.parametrize(
    ("positives", "negatives", "share", "kept"),
    [
        (10, 990, 0.2, 40),
        (10, 990, 0.3, 24),
        (10, 990, 1.5, 40),
        (10, 20, 0.2, 20),
        (3, 99, 0.3, 7),
        (0, 9, 0.2, 0),
    ],
)
def test_downsampling_returns_exact_class_counts(
    spark, positives, negatives, share, kept
):
    df = labelled(spark, positives, negatives)
    assert class_sizes(df.where(sampling.downsample_flag(df, "id", share))) == (
        positives,
        kept,
        0,
    )


def test_holdout_size_is_exact_with_more_than_two_counting_passes(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_BITS_PER_PASS", 3)
    df = labelled(spark, 30, 5_001)
    assert class_sizes(df.where(sampling.holdout_flag(df, "id"))) == (3, 501, 0)


@pytest.mark.parametrize(("positives", "negatives"), [(100, 2_000), (2, 1)])
def test_fold_sizes_differ_by_at_most_one(spark, positives, negatives):
    df = labelled(spark, positives, negatives)
    folds = df.withColumn("fold", sampling.fold_number(df, "id")).toPandas()
    assert folds.fold.isna().equals(folds.is_attributed.isna())
    for _, class_rows in folds.groupby("is_attributed"):
        sizes = [(class_rows.fold == fold).sum() for fold in range(3)]
        assert sum(sizes) == len(class_rows) and max(sizes) - min(sizes) <= 1


def test_holdout_depends_on_seed_but_not_row_order(spark):
    def get_holdout_ids(df, seed):
        return {
            row.id
            for row in df.where(sampling.holdout_flag(df, "id", seed=seed)).collect()
        }

    df = labelled(spark, 100, 3_000)
    assert (
        get_holdout_ids(df, 714)
        == get_holdout_ids(df.orderBy(rand(1)).repartition(5), 714)
        != get_holdout_ids(df, 715)
    )


def test_holdout_fold_and_row_id_are_uncorrelated(spark):
    df = labelled(spark, 0, 30_000, unlabelled=0)
    splits = {
        "held_out": sampling.holdout_flag(df, "id").cast("int"),
        "fold": sampling.fold_number(df, "id"),
    }
    correlations = (
        df.withColumns(splits)
        .agg(corr("id", "held_out"), corr("id", "fold"), corr(*splits))
        .first()
    )
    assert all(abs(correlation) < 0.02 for correlation in correlations)


def test_sampling_jobs_on_click_log(spark, medium_data):
    positives, negatives, _ = class_sizes(
        spark.read.parquet(f"{medium_data}/train_clicks.parquet")
    )
    flags = jobs.downsample_negatives(spark, medium_data)
    assert class_sizes(flags) == (positives, negatives, 0)
    assert class_sizes(flags.where("kept_20")) == (positives, 4 * positives, 0)
    assert class_sizes(flags.where("kept_30")) == (
        positives,
        math.ceil(7 * positives / 3),
        0,
    )
    assert flags.where("kept_20 != kept_invalid").isEmpty()

    holdout = jobs.stratified_split(spark, medium_data).where("held_out")
    assert class_sizes(holdout) == (
        math.ceil(positives / 10),
        math.ceil(negatives / 10),
        0,
    )
    first_fold = jobs.stratified_folds(spark, medium_data).where("fold = 0")
    assert class_sizes(first_fold) == (positives // 3, negatives // 3, 0)

    sampled_positives, sampled_negatives, _ = class_sizes(
        jobs.approx_downsample(spark, medium_data).where("kept")
    )
    assert sampled_positives == positives
    assert abs(sampled_negatives - 4 * positives) <= 5 * math.sqrt(4 * positives)
