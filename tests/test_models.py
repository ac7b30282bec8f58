"""Test boosted-tree models on a small synthetic dataset with a known signal."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr, lit, rand

from clickloom.models import boosting, rounds, trees
from clickloom.models.boosting import Booster
from clickloom.models.settings import (
    BAGGED,
    PRESETS,
    BoostingSettings,
    configure_models,
)
from clickloom.models.training import (
    auc_by_round,
    fit_merged,
    fit_model,
    learning_curve,
    merge_rows,
)
from clickloom.models.validation import cross_validate
from clickloom.operators.calibration import undo_class_weight
from clickloom.operators.sampling import fold_number, holdout_flag
from clickloom.runtime import get_shared_folder
from tests.support import rank_auc, collect_rows, session_settings

FEATURES = ["strong", "weak", "noise"]
FAST_SETTINGS = BoostingSettings(
    depth=2, rate=0.2, positive_weight=None, max_trees=4, max_bins=16
)


@pytest.fixture(scope="module")
def rows(spark):
    """Return rows where downloads are likely if ``strong`` is null or high, and slightly more so if ``weak`` is 0."""
    df = spark.range(6_000).selectExpr(
        "id",
        "nullif(pmod(hash(id, 1), 10), 0) AS strong",
        "pmod(hash(id, 2), 3) AS weak",
        "pmod(hash(id, 3), 1000) / 7 AS noise",
        "pmod(hash(id, 4), 100) < 2 + if(nvl(strong, 9) >= 8, 50, 0) + if(weak = 0, 8, 0) AS is_attributed",
    )
    return df.withColumns(
        {"held_out": holdout_flag(df, "id"), "fold": fold_number(df, "id")}
    ).checkpoint()


@pytest.fixture(scope="module")
def model(rows):
    return fit_model(rows, FEATURES, FAST_SETTINGS)


def make_settings(**overrides):
    return replace(FAST_SETTINGS, positive_weight=4, **overrides)


def grown(merged, features, settings, *tree_counts):
    with Booster(merged, features, settings) as booster:
        return [booster.grow(num_trees) for num_trees in tree_counts][-1]


def predict_probabilities(model, df):
    return [
        value
        for (value,) in collect_rows(
            model.predict(df).orderBy("id").select("probability")
        )
    ]


def test_model_generalizes_to_holdout_and_learns_from_nulls(model, rows):
    holdout = model.predict(rows.where("held_out")).toPandas()
    assert rank_auc(holdout.probability, holdout.is_attributed) > 0.8
    assert (
        holdout.probability[holdout.strong.isna()].min()
        > holdout.probability[holdout.strong == 1].max()
    )


def test_model_is_independent_of_row_order(model, rows):
    shuffled = rows.orderBy(rand(1)).repartition(7)
    assert predict_probabilities(
        fit_model(shuffled, FEATURES, FAST_SETTINGS), rows
    ) == predict_probabilities(model, rows)


def test_holdout_labels_only_affect_early_stopping(rows):
    flipped = fit_model(
        rows.withColumn("is_attributed", expr("is_attributed != held_out")),
        FEATURES,
        make_settings(),
    )
    baseline = fit_model(rows, FEATURES, make_settings())
    assert predict_probabilities(flipped.first_trees(1), rows) == predict_probabilities(
        baseline.first_trees(1), rows
    )


def test_merging_duplicate_rows_does_not_change_model(rows):
    features = ["strong", "weak"]
    merged, unmerged = (
        merge_rows(rows, features, split_column) for split_column in ("held_out", "id")
    )
    assert (merged.count() <= 60, unmerged.count()) == (True, 6_000)
    actual, expected = (
        grown(df, features, make_settings(min_leaf_rows=300), 3)
        for df in (merged, unmerged)
    )
    assert actual == expected


def test_trees_match_exhaustive_split_search(rows):
    pdf = rows.orderBy("id").toPandas().fillna(-1)
    labels = pdf.is_attributed.to_numpy()
    weights = np.where(pdf.is_attributed, 4.0, 1.0)
    margins = np.full(
        len(pdf), np.log((weights[labels].sum() + 1) / (weights[~labels].sum() + 1))
    )
    split_masks = [
        (pdf[name] <= value).to_numpy()
        for name in ("strong", "weak")
        for value in pdf[name].unique()
    ]
    for _ in range(3):
        probabilities, leaves = 1 / (1 + np.exp(-margins)), [np.ones(len(pdf), bool)]
        grad_hess = np.stack(
            [
                weights * (labels - probabilities),
                weights * probabilities * (1 - probabilities),
            ]
        )
        for _ in range(2):
            candidates = [
                np.array([[leaf & mask, leaf & ~mask] for mask in split_masks])
                for leaf in leaves
            ]
            gains = [
                ((splits @ grad_hess[0]) ** 2 / (splits @ grad_hess[1] + 1)).sum(axis=1)
                for splits in candidates
            ]
            leaves = [
                leaf
                for splits, gain in zip(candidates, gains)
                for leaf in splits[gain.argmax()]
            ]
        margins += sum(
            leaf * 0.2 * (leaf @ grad_hess[0]) / (leaf @ grad_hess[1] + 1)
            for leaf in leaves
        )
    model = grown(
        merge_rows(rows, ["strong", "weak"]),
        ["strong", "weak"],
        make_settings(overlap_trees=False),
        3,
    )
    assert predict_probabilities(model, rows) == pytest.approx(
        1 / (1 + np.exp(-margins)), abs=1e-5
    )


def test_block_size_and_incremental_training_do_not_change_model(rows, monkeypatch):
    merged = merge_rows(rows, FEATURES)
    expected = grown(merged, FEATURES, make_settings(), 10)
    monkeypatch.setattr(boosting, "_FEWEST_PER_BLOCK", 200)
    monkeypatch.setattr(boosting, "_FEWEST_PER_TASK", 200)
    assert grown(merged, FEATURES, make_settings(), *range(1, 11)) == expected


@pytest.mark.parametrize("depth", [3, 5])
def test_shared_histograms_match_per_tree_histograms(depth):
    rng = np.random.default_rng(5)
    settings = make_settings(depth=depth)
    bins = rng.integers(0, 17, (4, 5_000), np.uint8)
    class_counts = rng.integers(0, 3, (2, 5_000))
    block, state = trees.Block(
        0, bins, *class_counts, rng.normal(size=5_000)
    ), boosting.GrowthState((), (trees.Tree(0),))
    for _ in range(depth + 1):
        shared_histograms = trees.compute_histograms(block, state.growing, settings)
        per_tree_histograms = [
            trees.compute_histograms(block, [tree], settings) for tree in state.growing
        ]
        assert np.array_equal(
            shared_histograms, np.concatenate(per_tree_histograms, axis=1)
        )
        state = state.advanced(shared_histograms, settings)


def test_cache_eviction_does_not_change_model(spark, rows, monkeypatch):
    monkeypatch.setattr(boosting, "_FEWEST_PER_BLOCK", 200)
    monkeypatch.setattr(boosting, "_FEWEST_PER_TASK", 200)
    monkeypatch.setattr(boosting, "_STAGES_PER_CHECKPOINT", 2)
    merged = merge_rows(rows, FEATURES)
    with Booster(merged, FEATURES, make_settings()) as booster:
        for num_trees in range(1, 6):
            actual = booster.grow(num_trees)
            for cached_rdd in list(
                spark.sparkContext._jsc.getPersistentRDDs().values()
            ):
                cached_rdd.unpersist(True)
    assert actual == grown(merged, FEATURES, make_settings(), 5)


def test_undo_class_weight_restores_observed_rate(rows):
    settings = replace(FAST_SETTINGS, positive_weight=20, rate=0.5)
    probability = grown(
        merge_rows(rows, FEATURES), FEATURES, settings, 15
    ).probability()
    means = map(
        avg,
        (
            probability,
            undo_class_weight(probability, 20),
            col("is_attributed").cast("int"),
        ),
    )
    uncalibrated, calibrated, observed = rows.agg(*means).first()
    assert uncalibrated > 2 * observed and calibrated == pytest.approx(
        observed, rel=0.05
    )


def test_large_bagged_model_is_independent_of_partition_count(spark):
    df = spark.range(150_000).selectExpr(
        *(
            f"pmod(hash(id, {seed}), 999) AS {name}"
            for seed, name in enumerate(FEATURES)
        ),
        "pmod(hash(id, 9), 5000) < strong AS is_attributed",
        "id % 10 = 0 AS held_out",
    )
    models = []
    for num_partitions in ("3", "8"):
        with session_settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            models.append(
                fit_model(
                    df.repartition(int(num_partitions)),
                    FEATURES,
                    replace(BAGGED, max_trees=5),
                )
            )
    assert models[0] == models[1]


def test_binning_preserves_signal_and_matches_raw_value_auc(rows):
    noisy_df = rows.withColumn("blurred", col("strong") + col("noise") / 143)
    merged = merge_rows(noisy_df, ["blurred", "weak"])
    model = grown(
        merged, ["blurred", "weak"], replace(FAST_SETTINGS, bin_sample=500), 3
    )
    assert list(map(len, model.edges)) == [16, 3]

    holdout = model.predict(noisy_df.where("held_out")).toPandas()
    raw_value_auc = rank_auc(holdout.probability, holdout.is_attributed)
    assert raw_value_auc > 0.8
    assert auc_by_round(
        merged, {True: model}, first_round=3
    ).first().auc == pytest.approx(raw_value_auc)


def test_early_stopping_selects_best_round_within_patience(rows):
    settings = make_settings(depth=1, max_trees=2000, patience=40)
    merged = merge_rows(rows, FEATURES)
    fit = fit_merged(merged, FEATURES, settings)
    best_round = fit.model.tree_count
    full_model = grown(merged.where("NOT _part"), FEATURES, settings, best_round + 40)
    aucs = [
        row.auc for row in sorted(auc_by_round(merged, {True: full_model}).collect())
    ]
    assert fit.grown == full_model and aucs.index(max(aucs)) + 1 == best_round > 1

    curve = learning_curve(merged, fit).toPandas().set_index("round_no").sort_index()
    train = fit.model.predict(rows.where("NOT held_out")).toPandas()
    assert curve.holdout_auc.tolist() == aucs
    assert curve.train_auc[best_round] == pytest.approx(
        rank_auc(train.probability, train.is_attributed)
    )


def test_auc_by_round_matches_across_execution_plans(model, rows, monkeypatch):
    # Scale the counts so that the number of positive-negative pairs overflows 64 bits.
    scaled_counts = {name: col(name) * 10**9 for name in boosting.CLASSES}
    merged = merge_rows(rows, FEATURES).withColumns(scaled_counts).repartition(3)
    default_plan_aucs = sorted(
        auc_by_round(merged, {True: model, False: model}).collect()
    )
    monkeypatch.setattr(rounds, "_FEW_POSITIVES", 0)
    assert (
        sorted(auc_by_round(merged, {True: model, False: model}).collect())
        == default_plan_aucs
    )
    assert len(default_plan_aucs) == 2 * model.tree_count and all(
        0.7 < row.auc < 1 for row in default_plan_aucs
    )


@pytest.mark.parametrize(
    "held_out",
    ["false", "held_out AND NOT is_attributed", "held_out AND is_attributed"],
)
def test_training_stops_after_patience_when_holdout_lacks_a_class(rows, held_out):
    fit = fit_merged(
        merge_rows(rows.withColumn("held_out", expr(held_out)), FEATURES),
        FEATURES,
        make_settings(patience=2),
    )
    assert (fit.holdout_aucs, fit.model.tree_count) == ([None] * 3, 1)


def test_cross_validation_auc_is_mean_of_out_of_fold_aucs(rows):
    cv_result = cross_validate(rows, FEATURES, FAST_SETTINGS)
    scored = cv_result.predict_out_of_fold(rows).toPandas()
    assert sorted(scored.id) == list(range(6_000))
    aucs = [
        rank_auc(fold.probability, fold.is_attributed)
        for _, fold in scored.groupby("fold")
    ]
    assert cv_result.auc == pytest.approx(sum(aucs) / 3)


def test_fit_raises_without_labelled_rows(rows):
    with pytest.raises(ValueError, match="too few labelled rows"):
        fit_model(
            rows.withColumn("is_attributed", lit(None).cast("boolean")),
            FEATURES,
            FAST_SETTINGS,
        )


def test_unknown_model_is_logged_and_skipped(caplog):
    models = configure_models({"depth4": {"max_trees": 9}, "forest": None})
    assert models == {"depth4": replace(PRESETS["depth4"], max_trees=9)}
    assert "forest" in caplog.text
