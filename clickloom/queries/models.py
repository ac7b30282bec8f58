"""Training, feature selection and stacking jobs for download prediction models."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from clickloom.functions.columns import valid_probability
from clickloom.models import stacking
from clickloom.models.download_model import DownloadModel
from clickloom.models.importance import feature_ranking
from clickloom.models.settings import BAGGED, PRESETS, configure_models
from clickloom.models.training import (
    HELD_OUT,
    PART,
    fit_merged,
    fit_model,
    learning_curve,
    merge_rows,
)
from clickloom.models.validation import FOLD, cross_validate
from clickloom.operators.auc import roc_auc
from clickloom.operators.definitions import GroupAggregate
from clickloom.operators.event_log import EventLog
from clickloom.operators.features import add_features, by_name
from clickloom.operators.sampling import downsample_flag, fold_number, holdout_flag
from clickloom.operators.subsets import REPORT_ID, format_subset
from clickloom.operators.timeline import ROLE, Sessions
from clickloom.plans.backtest import backtest
from clickloom.plans.search import (
    FeatureSearch,
    StopRule,
    make_auc_scorer,
    search_models,
    materialize_folds,
)
from clickloom.plans.submission import (
    Recipe,
    load_all_predictions,
    submit,
    submit_from_logs,
)
from clickloom.queries import common
from clickloom.queries.common import (
    CLICK_FEATURES,
    IP_CLICKS,
    SCORE_COLUMNS,
    STANDARD_MODEL,
    labelled_with_holdout,
    fit_and_save_model,
    train_clicks,
    with_calendar,
    with_features,
)
from clickloom.runtime import new_workspace
from clickloom.schema import (
    CATEGORY_COLUMNS,
    LABEL,
    LOG_POSITION,
    ROW_ID,
    SUBMISSION_ID,
)
from clickloom.sources.tables import (
    export_csv,
    publish_table,
    read_table,
    write_submission,
)

STANDARD_FEATURES = (*CLICK_FEATURES, "ip_clicks")
MODEL_FAMILY = {"depth3": {}, "depth4": {}, "depth5": {}}
FIRST_LAYER_SUBSETS = {
    "depth3": [("app", "ip_clicks"), ("app", "channel")],
    "depth5": [("device", "ip_clicks")],
}
FIRST_LAYER = stacking.first_layer_members(
    {name: PRESETS[name] for name in FIRST_LAYER_SUBSETS}, FIRST_LAYER_SUBSETS
)
TOP_FEATURE_COUNT = 25

_CLICK_ID_EXPRS = (ROLE, LOG_POSITION, f"{SUBMISSION_ID} AS sub", f"{LABEL} AS target")


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the class-weighted download model with early stopping, and score every labelled click."""
    df = labelled_with_holdout(spark, data_dir, ip_clicks=IP_CLICKS)
    model = fit_model(df, STANDARD_FEATURES, BAGGED)
    predictions = model.predict(df).select(LOG_POSITION, LABEL, HELD_OUT, "probability")
    auc = (
        roc_auc(predictions.filter(HELD_OUT), {"model": col("probability")}).first().auc
    )
    return predictions.withColumns(
        {"best_round": lit(model.tree_count), "holdout_auc": lit(auc).cast("double")}
    )


def early_stopping_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report training and holdout AUC per boosting round, stopping after 50 rounds without holdout improvement."""
    merged_df = merge_rows(
        labelled_with_holdout(spark, data_dir, ip_clicks=IP_CLICKS), STANDARD_FEATURES
    )
    sizes = merged_df.filter(PART).agg(F.sum("positives"), F.sum("negatives")).first()
    counts = {
        name: lit(size).cast("long")
        for name, size in zip(("holdout_positives", "holdout_negatives"), sizes)
    }
    return learning_curve(
        merged_df, fit_merged(merged_df, STANDARD_FEATURES, BAGGED)
    ).withColumns(counts)


def daily_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest daily retraining by scoring each day with a model trained on the preceding days."""
    clicks = with_calendar(train_clicks(spark, data_dir))
    return backtest(clicks, CLICK_FEATURES, {"ip_clicks": IP_CLICKS}, STANDARD_MODEL)


def fit_model_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit every configured model on the same split so their predictions can be compared per click."""
    df = labelled_with_holdout(spark, data_dir, ip_clicks=IP_CLICKS)
    members = stacking.family_members(configure_models(MODEL_FAMILY), STANDARD_FEATURES)
    return (
        stacking.fit_layer(df, members)
        .predict(df)
        .select(LOG_POSITION, LABEL, HELD_OUT, *members)
    )


def cv_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate one feature set and return its out-of-fold predictions with the best round and AUC."""
    clicks = train_clicks(spark, data_dir)
    df = with_calendar(with_features(clicks, ip_clicks=IP_CLICKS)).withColumn(
        FOLD, fold_number(clicks, LOG_POSITION)
    )
    cv_result = cross_validate(df, STANDARD_FEATURES, STANDARD_MODEL)
    predictions = cv_result.predict_out_of_fold(df).select(
        LOG_POSITION, LABEL, FOLD, "probability"
    )
    return predictions.withColumns(
        {"best_round": lit(cv_result.best_tree_count), "cv_auc": lit(cv_result.auc)}
    )


def downsampled_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit with negatives downsampled to four per positive, preserving the holdout's original class balance."""
    clicks = train_clicks(spark, data_dir)
    is_holdout = holdout_flag(clicks, LOG_POSITION)
    is_sampled = downsample_flag(clicks.filter(~is_holdout), LOG_POSITION)
    split_columns = {
        HELD_OUT: is_holdout,
        "used_for": when(is_holdout, "holdout")
        .when(is_sampled, "fit")
        .otherwise("unused"),
    }
    df = (
        with_calendar(with_features(clicks, ip_clicks=IP_CLICKS))
        .filter(col(LABEL).isNotNull())
        .withColumns(split_columns)
    )
    settings = configure_models({"depth3": {"positive_weight": None}})["depth3"]
    model = fit_model(
        df.filter(col("used_for") != "unused"), STANDARD_FEATURES, settings
    )
    return model.predict(df).select(LOG_POSITION, LABEL, "used_for", "probability")


def predict_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a saved model and score every click in the supplement log."""
    model = DownloadModel.load(
        spark, fit_and_save_model(spark, data_dir, CLICK_FEATURES)
    )
    supplement_df = with_calendar(read_table(spark, data_dir, "supplement_clicks"))
    return model.predict(supplement_df).select(LOG_POSITION, "app", "probability")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the standard model's features by split count and gain, and export the ranking as CSV."""
    model_path = fit_and_save_model(
        spark, data_dir, STANDARD_FEATURES, ip_clicks=IP_CLICKS
    )
    return export_csv(
        feature_ranking(spark, model_path), new_workspace(spark, "importance")
    )


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit with count features for all combinations of up to three category columns, and return the top features."""
    key_sets = (
        keys
        for size in (1, 2, 3)
        for keys in itertools.combinations(sorted(CATEGORY_COLUMNS), size)
    )
    counts = by_name(map(GroupAggregate, key_sets))
    ranking = feature_ranking(
        spark,
        fit_and_save_model(
            spark, data_dir, [*sorted(CATEGORY_COLUMNS), *counts], **counts
        ),
    )
    return ranking.filter(col("place") <= TOP_FEATURE_COUNT).select(
        "place", "feature", "split", "gain"
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search subsets of three candidate features by cross-validated AUC until the stopping criterion is met."""
    candidates = ["app", "os", "ip_clicks"]
    df = with_features(train_clicks(spark, data_dir), ip_clicks=IP_CLICKS).select(
        LOG_POSITION, LABEL, *candidates
    )
    folds_df = materialize_folds(df, LOG_POSITION)
    path = new_workspace(spark, "searches")
    searches = search_models(
        folds_df,
        candidates,
        {"depth3": STANDARD_MODEL},
        path,
        StopRule(leaves=1, threshold=0.85),
    )
    return _trials_with_survival(searches["depth3"]).select(
        "subset", "step", "score", "alive", "is_leaf"
    )


def resume_feature_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a search after two trials, then resume it from its saved state with an additional feature."""
    clicks = train_clicks(spark, data_dir)
    path = new_workspace(spark, "search")
    scorer = make_auc_scorer(
        clicks.withColumn(FOLD, fold_number(clicks, LOG_POSITION)), STANDARD_MODEL
    )
    FeatureSearch(spark, path).run(scorer, ["app", "os"], StopRule(max_scores=2))
    resumed_search = FeatureSearch(spark, path).run(scorer, ["channel"])
    return _trials_with_survival(resumed_search).select(
        "subset", "run_no", "step", "score", "alive"
    )


def base_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each first-layer model on each of its feature subsets, and score the entire timeline."""
    df = _timeline_with_holdout(spark, data_dir)
    return (
        stacking.fit_layer(df, FIRST_LAYER)
        .predict(df)
        .selectExpr(*_CLICK_ID_EXPRS, *FIRST_LAYER)
    )


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-layer predictions, scoring labelled clicks out of fold to avoid target leakage."""
    df = _timeline_with_holdout(spark, data_dir)
    df = df.withColumn(FOLD, fold_number(df, LOG_POSITION))
    labelled_df = stacking.predict_out_of_fold(df, FIRST_LAYER, LOG_POSITION)
    unlabelled_df = stacking.fit_layer(df, FIRST_LAYER).predict(
        df.filter(isnull(LABEL))
    )
    return labelled_df.union(unlabelled_df).selectExpr(
        *_CLICK_ID_EXPRS, FOLD, *FIRST_LAYER
    )


def stacked_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the second-layer model family on predictions from three external models."""
    scores = read_table(spark, data_dir, "model_scores")
    valid_scores = {name: valid_probability(col(name)) for name in SCORE_COLUMNS}
    df = scores.withColumns({**valid_scores, HELD_OUT: holdout_flag(scores, ROW_ID)})
    members = stacking.family_members(configure_models(MODEL_FAMILY), SCORE_COLUMNS)
    return (
        stacking.fit_layer(df, members)
        .predict(df)
        .select(ROW_ID, SUBMISSION_ID, LABEL, *members)
    )


def single_model_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single-model submission file from the three logs and return its contents."""
    df = _timeline_with_holdout(spark, data_dir)
    predictions = fit_model(df, STANDARD_FEATURES, STANDARD_MODEL).predict(
        df.filter(col(ROLE) == "test")
    )
    return write_submission(
        predictions, new_workspace(spark, "submission"), "probability"
    )


def clicks_to_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline: ingestion, features, subset search, three model layers and the submission file."""
    derived = {"ip_clicks": IP_CLICKS, "next_gap": common.NEXT_APP_GAP}
    recipe = Recipe(offered=["app", *derived], derived=derived)
    return submit_from_logs(
        *common.read_click_logs(spark, data_dir), recipe, new_workspace(spark, "run")
    )


def multi_model_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a feature search for each of three models, blend across their leaf subsets and return all predictions."""
    models = configure_models(MODEL_FAMILY)
    derived = {"ip_clicks": IP_CLICKS}
    recipe = Recipe(
        offered=["app", "os", *derived],
        derived=derived,
        first_layer=models,
        second_layer=models,
    )
    store = common.build_feature_store(spark, data_dir)
    path = new_workspace(spark, "run")
    submit(store, recipe, path)
    return load_all_predictions(store, recipe, path, [LOG_POSITION])


def _timeline_with_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df, test_df, supplement_df = common.read_click_logs(spark, data_dir)
    timeline = EventLog(
        Sessions().timeline(train_df, test_df, supplement_df), [ROLE, LOG_POSITION]
    )
    df = add_features(timeline, {"ip_clicks": IP_CLICKS}).withColumn(
        HELD_OUT, holdout_flag(train_df, LOG_POSITION)
    )
    return publish_table(df, new_workspace(spark, "features"), partition_by=[ROLE])


def _trials_with_survival(search: FeatureSearch) -> DataFrame:
    status_df = (
        search.states()
        .judged()
        .select(col(REPORT_ID).alias("step"), format_subset(), "survives", "is_leaf")
    )
    return search.trials().join(
        status_df.withColumnRenamed("survives", "alive"), "step"
    )
