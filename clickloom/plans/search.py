"""Search feature subsets by cross-validated AUC, in order of increasing size.

Scoring dominates the cost and runs on Spark over the full training set. Selecting the next candidate
only needs the previous scores, one per cross-validation. Selection follows the rules described in
``clickloom.operators.subsets``, whose reports can also be run on the saved state.
"""

from __future__ import annotations

import time
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from clickloom.functions.subset_counting import SubsetCounter
from clickloom.models.settings import BoostingSettings
from clickloom.models.validation import FOLD, cross_validate
from clickloom.operators.sampling import fold_number
from clickloom.operators.subsets import REPORT_ID, SEARCH_ID, SearchStates
from clickloom.runtime import new_workspace, run_concurrently
from clickloom.schema import DEFAULT_SEED, LABEL
from clickloom.sources.batch_table import BatchTable
from clickloom.sources.tables import publish_table

Subset = frozenset[str]
Scorer = Callable[[Sequence[str]], float]


@dataclass(frozen=True)
class StopRule:
    """Stop once ``leaves`` leaf subsets score better than ``threshold``, or after ``max_scores`` trials in one run."""

    leaves: int = 1
    threshold: float = 0.85
    max_scores: int | None = None


class FeatureSearch:
    """A feature search for one model that checkpoints after every trial and resumes from any saved state."""

    def __init__(
        self, spark: SparkSession, path: str, higher_is_better: bool = True
    ) -> None:
        self._spark = spark
        self._state = BatchTable(spark, path)
        self._sign = 1 if higher_is_better else -1
        self.scores: dict[Subset, float] = {}
        self._positions: dict[str, int] = {}
        self._alive: set[Subset] = {frozenset()}
        self._beaten_with: dict[str, list[Subset]] = defaultdict(list)
        self._ready: set[Subset] = set()
        self._living = SubsetCounter(0)
        self._run_no = 0
        if self._state.batches():
            self._restore()

    @property
    def offered(self) -> set[str]:
        """The features in the search space."""
        return set(self._positions)

    def run(
        self,
        scorer: Scorer,
        features: Iterable[str] = (),
        stop_rule: StopRule = StopRule(),
    ) -> FeatureSearch:
        """Add ``features`` to the search space and score subsets until ``stop_rule`` is met or none remain.

        Subsets are scored sequentially and each result is saved before the next trial, so none is lost or recomputed.
        """
        self._offer(features)
        self._run_no += 1
        last_step = (
            None
            if stop_rule.max_scores is None
            else len(self.scores) + stop_rule.max_scores
        )
        while (
            self._ready
            and len(self.scores) != last_step
            and not self._has_enough_leaves(stop_rule)
        ):
            names = min(map(sorted, self._ready), key=_subset_sort_key)
            start_time = time.monotonic()
            self._record(names, float(scorer(names)), start_time)
        return self

    def candidates(self) -> list[list[str]]:
        """Return the unscored subsets whose parents (one feature fewer) are all scored survivors, smallest first."""
        return sorted(map(sorted, self._ready), key=_subset_sort_key)

    def leaves(self) -> list[list[str]]:
        """Return the scored, surviving subsets that have no surviving proper superset."""
        return sorted(sorted(subset) for subset in self.scores if self._is_leaf(subset))

    def progress(self) -> float:
        """Return the fraction of surviving subsets that have been scored."""
        return (
            (len(self._alive) - 1) / (self._living.count - 1)
            if self._positions
            else 1.0
        )

    def trials(self) -> DataFrame:
        """Return the saved state: one row per scored subset, with its step, run number and resulting progress."""
        return self._state.read()

    def states(self, stop_rule: StopRule = StopRule()) -> SearchStates:
        """Load the saved state for reports such as the learning curve or pruning, using steps as report ids."""
        search = self._spark.range(0, 1, 1, 1).select(
            col("id").alias(SEARCH_ID),
            lit(sorted(self.offered)).alias("features"),
            lit(self._sign > 0).alias("higher_is_better"),
            lit(stop_rule.leaves).alias("stop_number"),
            lit(stop_rule.threshold).alias("stop_threshold"),
        )
        return SearchStates(
            search,
            self.trials().withColumns({SEARCH_ID: lit(0), REPORT_ID: col("step")}),
        )

    def _restore(self) -> None:
        trials = self.trials()
        self._run_no, features = trials.agg(
            F.max("run_no"), max_by("offered", "step")
        ).first()
        self._offer(features)
        ordered_trials = (
            trials.orderBy("step").select("features", "score").toLocalIterator()
        )
        self._count_out(
            *(
                names
                for names, score in ordered_trials
                if not self._take_in(frozenset(names), score)
            )
        )

    def _offer(self, names: Iterable[str]) -> None:
        for name in sorted(set(names) - self._positions.keys()):
            self._positions[name] = len(self._positions)
            self._ready.add(frozenset([name]))
        self._living.widen(len(self._positions))

    def _take_in(self, subset: Subset, score: float) -> bool:
        """Record a candidate's score and return whether it survives.

        No survivor scores worse than its subsets, so comparing with the immediate parents is sufficient.
        No superset has been scored yet.
        """
        self.scores[subset] = score
        self._ready.discard(subset)
        if any(
            self._sign * (self.scores.get(subset - {name}, score) - score) > 0
            for name in subset
        ):
            for name in subset:
                self._beaten_with[name].append(subset - {name})
            return False
        self._alive.add(subset)
        supersets = (subset | {name} for name in self._positions.keys() - subset)
        self._ready.update(
            superset
            for superset in supersets
            if all(superset - {name} in self._alive for name in superset)
        )
        return True

    def _count_out(self, *dominated_subsets: Iterable[str]) -> None:
        self._living.rule_out(
            *(map(self._positions.get, names) for names in dominated_subsets)
        )

    def _is_leaf(self, subset: Subset) -> bool:
        unused_features = self._positions.keys() - subset
        return subset in self._alive and all(
            any(map(subset.issuperset, self._beaten_with[name]))
            for name in unused_features
        )

    def _has_enough_leaves(self, stop_rule: StopRule) -> bool:
        qualifying = (
            subset
            for subset, score in self.scores.items()
            if self._sign * (score - stop_rule.threshold) > 0
        )
        return sum(map(self._is_leaf, qualifying)) >= stop_rule.leaves

    def _record(self, names: Sequence[str], score: float, start_time: float) -> None:
        elapsed_seconds = time.monotonic() - start_time
        if not self._take_in(frozenset(names), score):
            self._count_out(names)
        trial = {
            "step": len(self.scores),
            "run_no": self._run_no,
            "features": list(names),
            "score": score,
            "run_seconds": elapsed_seconds,
            "progress": self.progress(),
            "offered": sorted(self.offered),
        }
        trial_df = self._spark.range(0, 1, 1, 1).select(
            *(lit(value).alias(name) for name, value in trial.items())
        )
        self._state.write(trial_df, trial["step"])


def _subset_sort_key(names: list[str]) -> tuple[int, list[str]]:
    return len(names), names


def materialize_folds(
    df: DataFrame, row_id: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Materialize the labelled rows, so each subset reads only its own columns, and assign folds."""
    labelled = publish_table(
        df.filter(col(LABEL).isNotNull()), new_workspace(df.sparkSession, "labelled")
    )
    return labelled.withColumn(FOLD, fold_number(labelled, row_id, seed=seed))


def make_auc_scorer(folds_df: DataFrame, settings: BoostingSettings) -> Scorer:
    """Return a scorer that computes a subset's best mean cross-validated AUC; all subsets share the same folds."""
    return lambda names: cross_validate(folds_df, names, settings).auc


def search_models(
    folds_df: DataFrame,
    features: Sequence[str],
    models: Mapping[str, BoostingSettings],
    path: str,
    stop_rule: StopRule = StopRule(),
) -> dict[str, FeatureSearch]:
    """Run or resume one search per model concurrently, each with its own saved state under ``path``."""

    def run_search(name: str) -> FeatureSearch:
        scorer = make_auc_scorer(folds_df, models[name])
        return FeatureSearch(folds_df.sparkSession, f"{path}/{name}").run(
            scorer, features, stop_rule
        )

    return dict(
        zip(
            models,
            run_concurrently(folds_df.sparkSession, run_search, models),
            strict=True,
        )
    )
