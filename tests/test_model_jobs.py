"""Run the model jobs on the click logs with full settings and validate their predictions."""

import math
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from clickloom.queries import models
from clickloom.queries.ingest import HOUR_SESSIONS_SQL, INGEST_CLICKS_SQL
from tests.brute_force import SearchSpace
from tests.support import rank_auc, run_sql

pytestmark = pytest.mark.slow

PROBABILITY_COLUMNS = ["p_depth3", "p_depth4", "p_depth5"]
LONG_JOBS = [
    models.clicks_to_submission,
    models.multi_model_blend,
    models.resume_feature_search,
    models.select_features,
]


@pytest.fixture(scope="module")
def table(medium_data):
    return lambda name: pq.read_table(f"{medium_data}/{name}.parquet").to_pandas()


@pytest.fixture(scope="module")
def run(spark, medium_data):
    """Yield a job runner. Training on small data is latency-bound, so long searches run in background threads."""

    def run_job(job):
        return job(spark, medium_data).toArrow().to_pandas()

    with ThreadPoolExecutor(len(LONG_JOBS)) as pool:
        futures = {job: pool.submit(run_job, job) for job in LONG_JOBS}
        yield lambda job: futures[job].result() if job in futures else run_job(job)


@pytest.fixture(scope="module")
def labelled(table):
    return (
        table("train_clicks")
        .dropna(subset="is_attributed")
        .astype({"is_attributed": bool})
    )


def assert_complete_predictions(result, labelled, columns):
    assert dict(zip(result.log_pos, result.is_attributed)) == dict(
        zip(labelled.log_pos, labelled.is_attributed)
    )
    assert len(result) == len(labelled)
    assert all(result[column].between(0, 1).all() for column in columns)


def assert_favours_good_apps(apps, probabilities, labelled):
    conversion_rates = labelled.groupby("app").is_attributed.mean()
    is_high_converting = apps.isin(
        conversion_rates.index[conversion_rates > labelled.is_attributed.mean()]
    )
    assert probabilities.between(0, 1).all()
    assert (
        probabilities[is_high_converting].mean()
        > probabilities[~is_high_converting].mean()
    )


def assert_valid_search(trials, candidate_features):
    """Replay the trials and assert that each was a valid candidate and the search stopped at the correct step."""
    scores = {}
    for trial in trials.sort_values("step").itertuples():
        space = SearchSpace(candidate_features, scores)
        assert not any(scores[leaf] > 0.85 for leaf in space.leaves())
        assert frozenset(trial.subset.split(",")) in space.candidates()
        scores = scores | {frozenset(trial.subset.split(",")): trial.score}
    space = SearchSpace(candidate_features, scores)
    assert not space.candidates() or any(scores[leaf] > 0.85 for leaf in space.leaves())
    assert {
        frozenset(subset.split(",")) for subset in trials.subset[trials.alive]
    } == space.scored_survivors
    return space


def test_single_model_fit_and_early_stopping(run, labelled):
    result = run(models.fit_boosted_trees)
    holdout = result[result.held_out]
    assert_complete_predictions(result, labelled, ["probability"])
    assert holdout.is_attributed.sum() == math.ceil(labelled.is_attributed.sum() / 10)
    assert result.holdout_auc.unique() == pytest.approx(
        [rank_auc(holdout.probability, holdout.is_attributed)]
    )
    assert result.holdout_auc[0] > 0.65

    curve = run(models.early_stopping_curve).set_index("round_no").sort_index()
    assert curve.index.tolist() == list(range(1, result.best_round[0] + 51))
    assert curve.best_round.tolist() == [
        curve.holdout_auc[:round_no].idxmax() for round_no in curve.index
    ]
    assert (curve.holdout_auc.idxmax(), curve.holdout_auc.max()) == (
        result.best_round[0],
        result.holdout_auc[0],
    )
    assert curve.train_auc.iloc[-1] > max(0.8, curve.train_auc[1])
    assert set(curve.holdout_positives + curve.holdout_negatives) == {len(holdout)}


def test_daily_backtest(run, table, labelled):
    result = run(models.daily_backtest)
    clicks = table("train_clicks").dropna(subset="click_time")
    clicks["day"] = clicks.click_time.dt.tz_convert("Asia/Shanghai").dt.date
    assert result.local_date.nunique() >= 2
    for day, scored in result.groupby("local_date"):
        history = clicks[clicks.day <= day]
        history = history.assign(
            size=history.groupby("ip", dropna=False).log_pos.transform("size")
        )
        day_clicks = history[
            (history.day == day) & history.log_pos.isin(labelled.log_pos)
        ]
        assert dict(zip(scored.log_pos, scored.ip_clicks)) == dict(
            zip(day_clicks.log_pos, day_clicks["size"])
        )
        assert scored.day_auc.unique() == pytest.approx(
            [rank_auc(scored.probability, scored.is_attributed)]
        )
        assert scored.day_auc.min() > 0.65


def test_model_family(run, labelled):
    result = run(models.fit_model_family)
    holdout = result[result.held_out]
    assert_complete_predictions(result, labelled, PROBABILITY_COLUMNS)
    assert len({tuple(result[column]) for column in PROBABILITY_COLUMNS}) == 3
    assert all(
        rank_auc(result[column], result.is_attributed) > 0.75
        for column in PROBABILITY_COLUMNS
    )
    assert all(
        rank_auc(holdout[column], holdout.is_attributed) > 0.65
        for column in PROBABILITY_COLUMNS
    )


def test_cross_validation(run, labelled):
    result = run(models.cv_score)
    assert_complete_predictions(result, labelled, ["probability"])
    aucs = [
        rank_auc(fold.probability, fold.is_attributed)
        for _, fold in result.groupby("fold")
    ]
    assert result.cv_auc.unique() == pytest.approx([sum(aucs) / 3])
    assert result.cv_auc[0] > 0.7 and 1 <= result.best_round[0] <= 50


def test_downsampled_fit(run, labelled):
    result = run(models.downsampled_fit)
    assert_complete_predictions(result, labelled, ["probability"])
    train, holdout = (result[result.used_for == split] for split in ("fit", "holdout"))
    assert len(train) == 5 * train.is_attributed.sum()
    assert (
        train.is_attributed.sum() + holdout.is_attributed.sum()
        == labelled.is_attributed.sum()
    )
    assert rank_auc(holdout.probability, holdout.is_attributed) > 0.65


def test_feature_importance(run):
    gain = run(models.feature_importance).set_index("feature").gain
    assert gain.sum() == pytest.approx(100) and len(gain) == 6
    assert gain["app"] + gain["ip_clicks"] > gain["os"] + gain["hour"]

    top_features = run(models.top_features).sort_values(
        ["split", "feature"], ascending=[False, True]
    )
    assert top_features.place.tolist() == list(range(1, 26))
    assert {"app", "ip"} & set(
        top_features.feature[top_features.gain.idxmax()].split("_")
    )


def test_feature_search(run):
    trials = run(models.select_features)
    space = assert_valid_search(trials, ["app", "os", "ip_clicks"])
    assert {
        frozenset(subset.split(",")) for subset in trials.subset[trials.is_leaf]
    } == space.leaves()
    assert trials.score.max() > 0.7 and space.merits[frozenset({"os"})] < 0.65


def test_resumed_search(run):
    trials = run(models.resume_feature_search)
    space = assert_valid_search(trials, ["app", "os", "channel"])
    assert set(trials.subset[trials.run_no == 1]) == {"app", "os"}
    assert space.merits[frozenset({"app"})] > 0.65


def test_base_model_predictions(run, medium_data):
    result = run(models.base_predictions)
    assert len(result) == run_sql(INGEST_CLICKS_SQL, medium_data).num_rows
    labelled_rows = result.dropna(subset="target")
    for column in (
        "depth3_app_ip_clicks",
        "depth3_app_channel",
        "depth5_device_ip_clicks",
    ):
        assert (
            result[column].between(0, 1).all()
            and rank_auc(labelled_rows[column], labelled_rows.target) > 0.7
        )


def test_base_model_out_of_fold_predictions(run, table, medium_data):
    result = run(models.out_of_fold_predictions)
    assert len(result) == run_sql(INGEST_CLICKS_SQL, medium_data).num_rows
    assert result.fold.isna().equals(result.target.isna())
    for column in models.FIRST_LAYER:
        aucs = [
            rank_auc(fold[column], fold.target) for _, fold in result.groupby("fold")
        ]
        assert result[column].between(0, 1).all() and sum(aucs) / 3 > 0.65
    labelled_rows = result.dropna(subset="fold").merge(
        table("train_clicks"), on="log_pos"
    )
    assert (
        labelled_rows.groupby(["app", "channel", "fold"])
        .depth3_app_channel.nunique()
        .max()
        == 1
    )
    assert (
        labelled_rows.groupby(["app", "channel"]).depth3_app_channel.nunique().max()
        == 3
    )


def test_multi_model_blend(run, table, labelled):
    result = run(models.multi_model_blend)
    base_predictions = result[result.layer == 1]
    best_scores = base_predictions.groupby(
        base_predictions.predictor.str.partition(":")[0]
    ).score.max()
    assert (
        best_scores.index.tolist() == list(models.MODEL_FAMILY)
        and best_scores.min() > 0.7
    )
    assert result.score.isna().equals(result.layer > 1)
    pivoted = result.pivot(index="click_id", columns="predictor", values="probability")
    assert pivoted.notna().all(axis=None)
    assert pivoted.blend.tolist() == pytest.approx(
        pivoted[list(models.MODEL_FAMILY)].mean(axis=1).tolist()
    )
    clicks = pivoted.merge(table("test_clicks"), on="click_id")
    assert_favours_good_apps(clicks.app, clicks.blend, labelled)


def test_stacked_predictions(run, table):
    result = run(models.stacked_predictions)
    assert sorted(result.row_id) == sorted(table("model_scores").row_id)
    labelled_rows = result.dropna(subset="is_attributed")
    for column in PROBABILITY_COLUMNS:
        assert (
            result[column].between(0, 1).all()
            and rank_auc(labelled_rows[column], labelled_rows.is_attributed) > 0.8
        )


@pytest.mark.parametrize(
    "job", [models.single_model_submission, models.clicks_to_submission]
)
def test_submissions(run, table, labelled, medium_data, job):
    result = run(job).merge(table("test_clicks"), on="click_id", validate="1:1")
    assert sorted(result.click_id) == sorted(
        run_sql(HOUR_SESSIONS_SQL, medium_data)["click_id"].to_pylist()
    )
    assert_favours_good_apps(result.app, result.is_attributed, labelled)
