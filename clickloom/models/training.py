"""Fitting class-weighted boosted trees, with early stopping on a holdout."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from clickloom.models.binning import feature_values
from clickloom.models.boosting import Booster
from clickloom.models.download_model import DownloadModel
from clickloom.models.rounds import EvaluationSet
from clickloom.models.settings import BoostingSettings
from clickloom.runtime import materialize, passing_scratch
from clickloom.schema import LABEL

HELD_OUT = "held_out"
PART = "_part"

# Judging rounds takes a job of its own however many they are, so at least so many trees are grown between looks.
_MIN_TREES_PER_EVALUATION = 50


@dataclass(frozen=True)
class FitResult:
    """All rounds up to the one that ended training, with the holdout's AUC after each; None if it lacks a class."""

    grown: DownloadModel
    holdout_aucs: list[float | None]
    best_rounds: list[int]

    @property
    def model(self) -> DownloadModel:
        """The model of the earliest round with the highest holdout AUC."""
        return self.grown.first_trees(self.best_rounds[-1])


def merge_rows(
    rows: DataFrame, features: Sequence[str], part: str = HELD_OUT, label: str = LABEL
) -> DataFrame:
    """Count the labelled rows of each class that are equal in features and ``part``, a holdout flag or a fold.

    Trees cannot tell such counts from the rows themselves. This is the only pass over ``rows``.
    """
    if not features:
        raise ValueError("a model needs at least one feature")
    values = (
        value.alias(f"_input{index}")
        for index, value in enumerate(feature_values(features))
    )
    groups = rows.filter(col(label).isNotNull()).groupBy(*values, col(part).alias(PART))
    return materialize(
        groups.agg(
            count_if(label).alias("positives"), count_if(~col(label)).alias("negatives")
        )
    )


def fit_model(
    rows: DataFrame,
    features: Sequence[str],
    settings: BoostingSettings,
    held_out: str = HELD_OUT,
    label: str = LABEL,
) -> DownloadModel:
    """Fit on the labelled rows that are not flagged in ``held_out``; the flagged ones decide when to stop."""
    with passing_scratch(rows.sparkSession):
        return fit_merged(
            merge_rows(rows, features, held_out, label), features, settings
        ).model


def fit_merged(
    merged: DataFrame, features: Sequence[str], settings: BoostingSettings
) -> FitResult:
    """Boost until ``patience`` rounds in a row have not raised the holdout's AUC at all, or ``max_trees``."""
    aucs, best_rounds, best = [], [], 1
    with Booster(merged.filter(~col(PART)), features, settings) as booster:
        holdout = EvaluationSet(merged.filter(PART), len(features))
        while True:
            horizon = max(
                best + settings.patience,
                len(aucs) + max(_MIN_TREES_PER_EVALUATION, len(aucs) // 6),
            )
            grown = booster.grow(min(horizon, settings.max_trees))
            measured = dict(holdout.aucs(grown, len(aucs) + 1).collect())
            for round_no in range(len(aucs) + 1, grown.tree_count + 1):
                aucs.append(measured.get(round_no))
                if aucs[-1] is not None and aucs[-1] > aucs[best - 1]:
                    best = round_no
                best_rounds.append(best)
                if round_no in (best + settings.patience, settings.max_trees):
                    return FitResult(grown.first_trees(round_no), aucs, best_rounds)


def auc_by_round(
    merged: DataFrame, models: Mapping[object, DownloadModel], first_round: int = 1
) -> DataFrame:
    """Return ``round_no``, the part and the exact ``auc`` of each part's own model, from one pass over the examples."""

    def measured(part: object, model: DownloadModel) -> DataFrame:
        examples = EvaluationSet(merged.filter(col(PART) == part), len(model.features))
        return examples.aucs(model, first_round).select(
            "round_no", lit(part).alias(PART), "auc"
        )

    return reduce(DataFrame.union, map(measured, models, models.values()))


def learning_curve(merged: DataFrame, fit: FitResult) -> DataFrame:
    """Return, for every round of a fit, its AUC on the fitting rows and on the holdout, and the best round so far."""
    rounds = [
        (round_no, *outcome)
        for round_no, outcome in enumerate(zip(fit.holdout_aucs, fit.best_rounds), 1)
    ]
    holdout = merged.sparkSession.createDataFrame(
        rounds, "round_no int, holdout_auc double, best_round int"
    )
    training = auc_by_round(merged, {False: fit.grown}).select(
        "round_no", col("auc").alias("train_auc")
    )
    return training.join(holdout, "round_no")
