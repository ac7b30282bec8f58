"""Tests for AUC, blending and sketch-based estimates."""

import math
import random
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, exp, greatest, lit, randn, when
from clickloom.operators.auc import approximate_auc, grouped_auc, roc_auc
from clickloom.operators.calibration import calibration_bands
from clickloom.operators.estimates import heavy_hitters
from clickloom.queries import reports, scores
from tests.support import rank_auc, collect_rows, session_settings


def test_auc_counts_ties_as_half_and_ignores_missing_values(spark):
    rows = [
        (0.1, False),
        (0.4, False),
        (0.4, True),
        (0.7, False),
        (0.8, True),
        (math.nan, True),
        (0.9, None),
    ]
    df = spark.createDataFrame(rows, "p double, is_attributed boolean")
    score_cols = {
        "all": col("p"),
        "high": when(col("p") > 0.75, col("p")),
        "none": lit(None),
    }
    expected = [("all", 2, 3, 0.75), ("high", 1, 0, None), ("none", 0, 0, None)]
    assert collect_rows(roc_auc(df, score_cols), "score_name") == expected
    assert collect_rows(approximate_auc(df, score_cols), "score_name") == expected


def test_calibration_bands_include_lower_bound_and_skip_invalid_rows(spark):
    valid = [(0.0, False), (0.25, True), (0.5, False), (1.0, True)]
    invalid = [(math.nan, True), (-1.0, True), (None, False), (0.5, None)]
    df = spark.createDataFrame(valid + invalid, "p double, is_attributed boolean")
    score_cols = {"model": col("p")}
    assert collect_rows(calibration_bands(df, score_cols, [0, 0.5, 1]), "band") == [
        ("model", 0, 0.0, 0.5, 2, 1, 0.125, 0.5, 0.28125),
        ("model", 1, 0.5, 1.0, 2, 1, 0.75, 0.5, 0.125),
    ]
    assert calibration_bands(df.limit(0), score_cols).collect() == []
    with pytest.raises(ValueError, match="edges must rise"):
        calibration_bands(df, score_cols, [0, 0.5, 0.5, 1])


def test_auc_is_exact_across_many_range_partitions(spark):
    rng = random.Random(3)
    labels = [rng.random() < 0.2 for _ in range(3_000)]
    pdf = pd.DataFrame(
        {
            "p": [round(rng.gauss(label, 1), 2) for label in labels],
            "is_attributed": labels,
        }
    )
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "23"},
    ):
        actual = roc_auc(spark.createDataFrame(pdf), {"p": col("p")}).first().auc
    assert actual == pytest.approx(rank_auc(pdf.p, pdf.is_attributed), abs=1e-12)


def test_auc_handles_pair_counts_exceeding_int64(spark):
    counts = [(0, 0.1, 10**11, 3 * 10**12), (0, 0.9, 3 * 10**11, 10**12)]
    df = spark.createDataFrame(
        counts, "model int, score double, positives long, negatives long"
    )
    assert grouped_auc(df, ["model"]).first().auc == pytest.approx(0.75, abs=1e-15)


def test_approximate_auc_is_accurate_for_clustered_or_tied_scores(spark):
    label = col("id") % 4 == 0
    signal = randn(7) + label.cast("int")
    df = (
        spark.range(40_000)
        .select(label.alias("is_attributed"), signal.alias("signal"))
        .checkpoint()
    )
    score_cols = {
        "crowded": exp(col("signal") * 20 - 200),
        "tied": greatest("signal", lit(1.0)),
    }
    exact, estimated = (
        collect_rows(auc_fn(df, score_cols), "score_name")
        for auc_fn in (roc_auc, approximate_auc)
    )
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], abs=0.002
    )


def test_approximate_auc_is_accurate_for_external_models(spark, medium_data):
    exact = collect_rows(scores.roc_auc(spark, medium_data), "score_name")
    estimated = collect_rows(scores.approx_roc_auc(spark, medium_data), "score_name")
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], abs=0.002
    )


@pytest.fixture(scope="module")
def clicks(medium_data):
    return (
        pq.read_table(f"{medium_data}/train_clicks.parquet")
        .to_pandas()
        .fillna({"channel": -1})
    )


def test_approx_distinct_counts_are_within_tolerance(spark, medium_data, clicks):
    dates = (
        clicks.click_time.dt.tz_convert("Asia/Shanghai")
        .dt.strftime("%Y-%m-%d")
        .fillna("None")
    )
    groups = dict(list(clicks.groupby([clicks.channel, dates])))
    estimates = (
        reports.approx_distinct_counts(spark, medium_data)
        .fillna(-1, "channel")
        .collect()
    )
    assert len(estimates) == len(groups)
    for estimate in estimates:
        group = groups[estimate.channel, str(estimate.local_date)]
        device_count = len(group[["ip", "device", "os"]].dropna().drop_duplicates())
        assert estimate.clicks == len(group)
        assert (estimate.ips, estimate.handsets) == pytest.approx(
            (group.ip.nunique(), device_count), rel=0.05, abs=2
        )


def test_approx_gap_quantiles_are_within_rank_tolerance(spark, medium_data, clicks):
    valid_pdf = clicks.dropna(subset=["ip", "click_time"]).sort_values("click_time")
    gaps = (
        valid_pdf.click_time.dt.floor("s")
        .groupby([valid_pdf.ip, valid_pdf.channel])
        .diff()
        .dt.total_seconds()
        .dropna()
    )
    by_channel = dict(list(gaps.groupby(valid_pdf.channel)))
    estimates = (
        reports.approx_gap_quantiles(spark, medium_data).fillna(-1, "channel").collect()
    )
    assert {row.channel: row.gaps for row in estimates} == {
        key: len(group) for key, group in by_channel.items()
    }
    for row in estimates:
        group = by_channel[row.channel]
        for quantile, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert estimate in set(group)
            assert (group < estimate).mean() <= quantile + 0.01 and (
                group <= estimate
            ).mean() >= quantile - 0.01


def test_approx_heavy_ips_finds_all_heavy_hitters(spark, medium_data, clicks):
    counts = clicks.ip.value_counts()
    assert (
        dict(collect_rows(reports.approx_heavy_ips(spark, medium_data)))
        == counts[200 * counts >= counts.sum()].to_dict()
    )


@pytest.mark.parametrize("heavy", ["id < 100", "id >= 19900", "id % 200 = 0"])
def test_heavy_hitter_at_threshold_is_found_regardless_of_row_position(spark, heavy):
    df = spark.range(0, 20_000, 1, 3).selectExpr(f"if({heavy}, -1, id) AS ip")
    assert collect_rows(heavy_hitters(df, "ip", 0.005)) == [(-1, 100)]


def test_weighted_blend_writes_submission_file(
    spark, small_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(scores, "new_workspace", lambda *_: str(tmp_path / "out"))
    blended_df = scores.weighted_blend(spark, small_data).drop("row_id")
    written_df = spark.read.csv(
        str(tmp_path / "out"),
        schema=blended_df.schema,
        header=True,
        enforceSchema=False,
    )
    assert (
        Counter(collect_rows(written_df))
        == Counter(collect_rows(blended_df))
        != Counter()
    )
