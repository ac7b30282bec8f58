"""Test large-scale training optimizations and verify that they leave models and scores unchanged."""

import gc
import importlib
from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD

from clickloom.functions.thinning import thin_counts
from clickloom.models import binning, boosting, download_model, rounds, trees
from clickloom.models.boosting import Booster
from clickloom.models.download_model import DownloadModel
from clickloom.models.settings import BAGGED, PRESETS
from clickloom.models.training import merge_rows
from tests.support import rank_auc, collect_rows
from tests.test_scaling import explain_plan

FEATURES = ["strong", "noise"]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(0, 20_000, 1, 2).selectExpr(
        "pmod(hash(id, 1), 200) AS strong",
        "pmod(hash(id, 2), 200) AS noise",
        "pmod(hash(id, 3), 300) < strong AS is_attributed",
        "false AS held_out",
    )


@pytest.fixture(scope="module")
def merged(rows):
    return merge_rows(rows, FEATURES)


def test_auc_with_thousands_of_positives_avoids_range_partitioning(
    rows, merged, monkeypatch
):
    monkeypatch.setattr(rounds, "_ROWS_AT_ONCE", 1_000)
    with Booster(merged, FEATURES, PRESETS["depth3"]) as booster:
        model = booster.grow(3)
    aucs = rounds.EvaluationSet(merged, len(FEATURES)).aucs(model, first_round=2)
    assert merged.where("positives > 0").count() > 5_000
    assert "rangepartitioning" not in explain_plan(aucs)
    predictions = {
        num_trees: model.first_trees(num_trees).predict(rows).toPandas()
        for num_trees in (2, 3)
    }
    expected = {
        num_trees: rank_auc(pdf.probability, pdf.is_attributed)
        for num_trees, pdf in predictions.items()
    }
    assert dict(aucs.collect()) == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("share", [0.05, 0.5, 0.7, 0.999])
@pytest.mark.parametrize("tail", [1.3, 2.5])
def test_thinning_matches_binomial_sampling(share, tail):
    counts = (np.random.default_rng(1).zipf(tail, 50_000) % 60_000).astype(np.uint16)
    counts[::9] = 0
    expected = np.random.default_rng(2).binomial(counts, share)
    assert np.array_equal(
        thin_counts(counts, share, np.random.default_rng(2)), expected
    )


def test_batched_tree_predictions_match_sum_of_individual_predictions():
    rng = np.random.default_rng(3)
    settings = PRESETS["depth4"]
    bins = rng.integers(0, 256, (3, 40_000), np.uint8)
    class_counts = rng.integers(0, 256, (2, 40_000), np.uint8)
    block, state = trees.Block(
        0, bins, *class_counts, np.zeros(40_000)
    ), boosting.GrowthState((), (trees.Tree(0),))
    for _ in range(10):
        state = state.advanced(state.summary(block, settings), settings)
    expected = sum(tree.predict(bins) for tree in state.finished)
    assert np.array_equal(
        trees.add_tree_predictions(block.margins, bins, state.finished), expected
    )
    click_counts = trees.compute_histograms(
        block, [trees.Tree(0)], replace(settings, min_leaf_rows=2)
    )[2]
    assert click_counts[0, 0].sum() == class_counts.sum()


def test_tasks_process_multiple_blocks_and_return_only_growth_state(
    merged, monkeypatch
):
    monkeypatch.setattr(boosting, "_FEWEST_PER_BLOCK", 500)
    with Booster(merged, FEATURES, BAGGED) as booster:
        expected = booster.grow(4)
    monkeypatch.setattr(boosting, "_FEWEST_PER_TASK", 4_000)
    monkeypatch.setattr(boosting, "_MOST_PER_TASK", 4_000)
    monkeypatch.setattr(boosting, "_HISTOGRAMS_PER_REDUCER", 2)
    monkeypatch.setattr(boosting, "_STAGES_PER_CHECKPOINT", 2)
    collected, original_collect = [], RDD.collect
    monkeypatch.setattr(
        RDD,
        "collect",
        lambda rdd: collected.append(original_collect(rdd)) or collected[-1],
    )
    with Booster(merged, FEATURES, BAGGED) as booster:
        assert booster._blocks.getNumPartitions() == 3
        for num_trees in range(1, 5):
            actual = booster.grow(num_trees)
            for cached_rdd in booster._cached:
                cached_rdd.unpersist(True)
    assert actual == expected
    assert collected and all(
        isinstance(item, boosting.GrowthState) for items in collected for item in items
    )


@pytest.mark.parametrize("row_count", [0, 7, 30_000])
def test_forest_prediction_matches_sum_of_mixed_depth_trees(row_count):
    rng = np.random.default_rng(4)
    settings = replace(PRESETS["depth5"], min_leaf_rows=50)
    bins = rng.integers(0, 256, (3, 30_000), np.uint8)
    class_counts = rng.integers(0, 2, (2, 30_000))
    block = trees.Block(0, bins, *class_counts, np.zeros(30_000))
    state = boosting.GrowthState((), (trees.Tree(0),))
    for _ in range(9):
        state = state.advanced(state.summary(block, settings), settings)
    ensemble = state.finished + state.growing
    batch = bins[:, :row_count]
    assert np.array_equal(
        trees.Forest(ensemble).predict(batch),
        sum(tree.predict(batch) for tree in ensemble),
    )


@pytest.mark.parametrize("overlap", [True, False])
def test_distributed_training_grows_multiple_trees_in_one_job(
    merged, monkeypatch, overlap
):
    settings = replace(PRESETS["depth3"], overlap_trees=overlap)
    with Booster(merged, FEATURES, settings) as booster:
        expected = booster.grow(5)
    monkeypatch.setattr(boosting, "_FEWEST_PER_BLOCK", 500)
    monkeypatch.setattr(boosting, "_FEWEST_PER_TASK", 4_000)
    monkeypatch.setattr(boosting, "_MOST_PER_TASK", 4_000)
    collect_calls, original_collect = [], RDD.collect
    monkeypatch.setattr(
        RDD, "collect", lambda rdd: collect_calls.append(rdd) or original_collect(rdd)
    )
    with Booster(merged, FEATURES, settings) as booster:
        assert booster._blocks.getNumPartitions() > 1
        assert (booster.grow(5), len(collect_calls)) == (expected, 1)


def test_only_bagged_models_use_small_blocks(merged, monkeypatch):
    monkeypatch.setattr(boosting, "_FEWEST_PER_BLOCK", 500)
    with Booster(merged, FEATURES, PRESETS["depth3"]) as unbagged, Booster(
        merged, FEATURES, BAGGED
    ) as bagged:
        assert (unbagged._blocks.count(), bagged._blocks.count()) == (1, 21)


@pytest.mark.parametrize("width", [1, 4, 5])
def test_paired_feature_histograms_match_per_feature_histograms(monkeypatch, width):
    rng = np.random.default_rng(6)
    settings = replace(PRESETS["depth3"], max_bins=20, min_leaf_rows=5)
    bins = rng.integers(0, 21, (width, 40_000), np.uint8)
    class_counts = rng.integers(0, 256, (2, 40_000), np.uint8)
    block = trees.Block(0, bins, *class_counts, rng.normal(size=40_000))
    state = boosting.GrowthState((), (trees.Tree(0),))
    for _ in range(4):
        state = state.advanced(state.summary(block, settings), settings)
    paired_histograms = state.summary(block, settings)
    monkeypatch.setattr(trees, "_MOST_PAIRED_CELLS", 0)
    assert np.array_equal(state.summary(block, settings), paired_histograms)


@pytest.mark.parametrize("overestimate", [1, 50])
def test_hash_prefilter_preserves_bin_edges(merged, overestimate):
    args = merged, merged.columns[:2], replace(PRESETS["depth3"], bin_sample=300)
    assert binning.compute_bin_edges(
        *args, overestimate * merged.count()
    ) == binning.compute_bin_edges(*args)


def make_stumps(num_trees):
    """Return decision stumps with varying leaf values but only two distinct splits."""
    splits = [trees.Split(0, index % 2, 40, index + 1.0) for index in range(num_trees)]
    return tuple(
        trees.Tree(index, ((split,),), (index / 64, -0.125))
        for index, split in enumerate(splits)
    )


def test_previously_evaluated_rounds_are_not_rescored_individually(monkeypatch):
    model = DownloadModel((), (), 0.0, make_stumps(30))
    bins = np.random.default_rng(7).integers(0, 99, (2, 500), np.uint8)
    expected = np.sort(sum(tree.predict(bins) for tree in model.trees))
    route_calls, original_route = [], trees.Tree.route
    monkeypatch.setattr(
        trees.Tree,
        "route",
        lambda tree, batch: route_calls.append(tree) or original_route(tree, batch),
    )
    [(scores, _)] = rounds._sorted_scores_by_round(model, bins, np.arange(1, 501), 30)
    assert np.array_equal(scores * trees.VALUE_STEP, expected) and len(route_calls) == 3


def test_forest_merges_trees_with_identical_splits():
    stumps = make_stumps(30)
    bins = np.random.default_rng(8).integers(0, 99, (2, 500), np.uint8)
    forest = trees.Forest(stumps)
    assert len(forest._values) == 2
    assert np.array_equal(
        forest.predict(bins), sum(tree.predict(bins) for tree in stumps)
    )


def test_lookup_table_predictions_match_tree_traversal(rows, merged, monkeypatch):
    with Booster(merged, FEATURES, PRESETS["depth4"]) as booster:
        model = booster.grow(20)
    unseen_df = rows.selectExpr("nullif(strong, 7) * 2 - 50 AS strong", "noise")
    lookup_predictions = collect_rows(model.predict(unseen_df))
    monkeypatch.setattr(download_model, "_MOST_TABULATED", 0)
    assert collect_rows(model.predict(unseen_df)) == lookup_predictions


def test_rows_with_identical_bins_are_merged_across_batches(spark, monkeypatch):
    monkeypatch.setattr(boosting, "_ROWS_PER_PACKING", 1)
    columns = (
        "id % 7 AS a",
        "id % 256 AS b",
        "id % 3 AS positives",
        f"if(id = 9, {2**40}, 200) AS others",
    )
    binned_df = spark.range(0, 45_000, 1, 3).selectExpr(*columns)
    blocks = boosting._build_blocks(binned_df, ["a", "b"], 5, 2, 0.0).collect()
    actual = [
        list(
            zip(
                *block.bins.tolist(), block.positives.tolist(), block.negatives.tolist()
            )
        )
        for block in blocks
    ]
    assert sorted(block.number for block in blocks) == list(range(5)) and all(
        records == sorted(records) for records in actual
    )
    assert sorted(sum(actual, [])) == collect_rows(
        binned_df.groupBy("a", "b").sum("positives", "others"), "a", "b"
    )


def test_training_worker_has_few_gc_tracked_objects(spark):
    def import_libraries(records):
        importlib.import_module("pandas")
        return records

    count_objects = boosting._pickle_once(lambda _: [len(gc.get_objects())])
    rdd = spark.sparkContext.parallelize([], 1).mapPartitions(import_libraries)
    assert rdd.mapPartitions(count_objects).collect()[0] < 21_000
