"""Feature set evaluation by cross-validated AUC."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickloom.models.boosting import Booster
from clickloom.models.download_model import DownloadModel
from clickloom.models.settings import BoostingSettings
from clickloom.models.training import PART, auc_by_round, merge_rows
from clickloom.operators.sampling import DEFAULT_FOLDS
from clickloom.runtime import passing_scratch, run_concurrently
from clickloom.schema import LABEL

FOLD = "fold"
VALIDATION_TREES = 50


@dataclass(frozen=True)
class CrossValidation:
    """Cross-validation result: one model per held-out fold, and the tree count with the best mean AUC."""

    models: dict[int, DownloadModel]
    best_tree_count: int
    auc: float

    def predict_out_of_fold(
        self, df: DataFrame, name: str = "probability", fold: str = FOLD
    ) -> DataFrame:
        """Return the rows assigned to a fold, with out-of-fold predictions at the best tree count."""
        scored_dfs = (
            model.first_trees(self.best_tree_count).predict(
                df.filter(col(fold) == fold_id), name
            )
            for fold_id, model in self.models.items()
        )
        return reduce(DataFrame.union, scored_dfs)


def cross_validate(
    df: DataFrame,
    features: Sequence[str],
    settings: BoostingSettings,
    *,
    folds: int = DEFAULT_FOLDS,
    max_trees: int = VALIDATION_TREES,
    fold: str = FOLD,
    label: str = LABEL,
) -> CrossValidation:
    """Fit the fold models concurrently, then evaluate every tree count in one pass over the held-out examples.

    Folds missing a class are excluded from the mean; if all are excluded, the AUC is 0.5.
    """

    def fit_fold(held_out_fold: int) -> DownloadModel:
        with Booster(
            merged_df.filter(col(PART) != held_out_fold), features, settings
        ) as booster:
            return booster.grow(len(round_aucs))

    round_aucs = [[] for _ in range(min(max_trees, settings.max_trees))]
    with passing_scratch(df.sparkSession):
        merged_df = merge_rows(df, features, fold, label)
        models = dict(
            enumerate(run_concurrently(df.sparkSession, fit_fold, range(folds)))
        )
        for row in (
            auc_by_round(merged_df, models).filter(col("auc").isNotNull()).collect()
        ):
            round_aucs[row.round_no - 1].append(row.auc)
    mean_aucs = [fmean(aucs or [0.5]) for aucs in round_aucs]
    return CrossValidation(models, mean_aucs.index(max(mean_aucs)) + 1, max(mean_aucs))
