"""Run the end-to-end pipeline: features, subset search, a three-layer stacked ensemble and the submission file."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from clickloom.functions.columns import named
from clickloom.models import stacking
from clickloom.models.settings import PRESETS, BoostingSettings, configure_models
from clickloom.models.training import HELD_OUT
from clickloom.models.validation import FOLD
from clickloom.operators.definitions import Feature
from clickloom.operators.sampling import fold_number, holdout_flag, filter_by_ids
from clickloom.plans.ingest import ingest_logs
from clickloom.plans.search import FeatureSearch, StopRule, search_models
from clickloom.schema import DEFAULT_SEED, LABEL, SUBMISSION_ID
from clickloom.sources import files
from clickloom.sources.tables import open_table, publish_if_absent, write_submission
from clickloom.store.feature_store import FeatureStore

_PREDICTOR_COLUMNS = ("layer", "predictor", "score", "probability")


@dataclass(frozen=True)
class Recipe:
    """The full configuration of a pipeline run.

    ``offered`` lists the candidate features, and ``derived`` defines those not yet in the store.
    ``weights`` maps second-layer models to blend weights, equal by default. ``positive_share`` enables downsampling.
    With ``out_of_fold``, the second layer is trained on out-of-fold first-layer predictions.
    """

    offered: Sequence[str]
    derived: Mapping[str, Feature] = field(default_factory=dict)
    first_layer: Mapping[str, BoostingSettings] = field(
        default_factory=lambda: {"depth3": PRESETS["depth3"]}
    )
    second_layer: Mapping[str, BoostingSettings] = field(default_factory=PRESETS.copy)
    weights: Mapping[str, float] | None = None
    stop: StopRule = StopRule()
    positive_share: float | None = None
    out_of_fold: bool = False
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not (self.offered and self.first_layer and self.second_layer):
            raise ValueError(
                "a recipe needs features on offer and a model in each layer"
            )
        if self.weights is not None and set(self.weights) != set(self.second_layer):
            raise ValueError("give one weight for each second-layer model")

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> Recipe:
        """Build a recipe from parsed YAML or JSON, where each layer maps preset names to setting overrides."""
        layers = {
            name: configure_models(config[name])
            for name in ("first_layer", "second_layer")
            if name in config
        }
        return cls(**{**config, **layers, "stop": StopRule(**config.get("stop", {}))})

    def describe(self) -> dict:
        """Return the recipe as a JSON-serializable dict for persistence and comparison."""
        return {
            **asdict(self),
            "offered": sorted(self.offered),
            "derived": {name: repr(feature) for name, feature in self.derived.items()},
        }


def submit_from_logs(
    train: DataFrame, test: DataFrame, supplement: DataFrame, recipe: Recipe, path: str
) -> DataFrame:
    """Run the full pipeline from the three input logs, storing the timeline and its features in ``<path>/store``."""
    return submit(ingest_logs(train, test, supplement, f"{path}/store"), recipe, path)


def submit(store: FeatureStore, recipe: Recipe, path: str) -> DataFrame:
    """Write ``<path>/submission`` and return each scored click's second-layer predictions and their blend.

    Settings, search states, models and predictions are all persisted under ``path``. Rerunning with the
    same recipe resumes the previous run; a different recipe requires a new path.
    """
    spark = store.spark
    _save_or_verify_recipe(spark, f"{path}/recipe.json", recipe)
    store.add(recipe.derived)
    predictions = publish_if_absent(
        spark, f"{path}/predictions", lambda: _predict(store, recipe, path)
    )
    if not files.exists(spark, f"{path}/submission"):
        write_submission(predictions, f"{path}/submission")
    return predictions.select(
        SUBMISSION_ID, *(f"p_{model}" for model in recipe.second_layer), LABEL
    )


def load_all_predictions(
    store: FeatureStore, recipe: Recipe, path: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Load a completed run's predictions in long format: one row per scored click, ``layer`` and ``predictor``.

    First-layer predictors have names such as ``depth4:app,os`` and include their subset's search ``score``.
    """

    def build_entry(
        layer: int, predictor: str, score: float | None, column: str
    ) -> Column:
        values = (lit(layer), lit(predictor), lit(score).cast("double"), named(column))
        return struct(
            *(value.alias(name) for value, name in zip(values, _PREDICTOR_COLUMNS))
        )

    entries = []
    for model, settings in recipe.first_layer.items():
        search = FeatureSearch(store.spark, f"{path}/searches/{model}")
        for column, member in stacking.first_layer_members(
            {model: settings}, {model: search.leaves()}
        ).items():
            score = search.scores[frozenset(member.features)]
            entries.append(
                build_entry(1, f"{model}:{','.join(member.features)}", score, column)
            )
    entries += [
        *(build_entry(2, model, None, f"p_{model}") for model in recipe.second_layer),
        build_entry(3, "blend", None, LABEL),
    ]
    predictions = open_table(store.spark, f"{path}/predictions").drop(SUBMISSION_ID)
    clicks = store.scoring_set([], extra_columns).join(predictions, store.row_id)
    return clicks.select(*extra_columns, SUBMISSION_ID, inline(array(*entries)))


def _predict(store: FeatureStore, recipe: Recipe, path: str) -> DataFrame:
    spark, row_id = store.spark, store.row_id
    sample = (
        store.downsample(recipe.positive_share, recipe.seed)
        if recipe.positive_share
        else None
    )
    training = publish_if_absent(
        spark,
        f"{path}/training",
        lambda: store.training_set(recipe.offered, sample=sample),
    )
    is_holdout = holdout_flag(training, row_id, seed=recipe.seed)
    training = training.withColumns(
        {FOLD: fold_number(training, row_id, seed=recipe.seed), HELD_OUT: is_holdout}
    )

    searches = search_models(
        training, recipe.offered, recipe.first_layer, f"{path}/searches", recipe.stop
    )
    leaves = {model: search.leaves() for model, search in searches.items()}
    base_models = stacking.first_layer_members(recipe.first_layer, leaves)
    if not base_models:
        raise RuntimeError(
            "the search stopped before it found a leaf; run again to continue it"
        )

    def predict_timeline() -> DataFrame:
        first_layer = stacking.fit_layer(training, base_models, f"{path}/first_layer")
        return first_layer.predict(
            store.full_set(recipe.offered, [SUBMISSION_ID, LABEL])
        ).drop(*recipe.offered)

    timeline = publish_if_absent(
        spark, f"{path}/first_layer_predictions", predict_timeline
    )
    if recipe.out_of_fold:
        model_dir = f"{path}/first_layer"
        meta_features = stacking.predict_out_of_fold(
            training, base_models, row_id, seed=recipe.seed, folder=model_dir
        )
    else:
        meta_features = (
            timeline if sample is None else filter_by_ids(timeline, sample, row_id)
        ).withColumn(HELD_OUT, is_holdout)
    meta_models = stacking.family_members(recipe.second_layer, list(base_models))
    second_layer = stacking.fit_layer(
        meta_features, meta_models, f"{path}/second_layer"
    )

    weights = [
        recipe.weights[model] if recipe.weights else 1 for model in recipe.second_layer
    ]
    blend = stacking.weighted_blend(dict(zip(meta_models, weights)))
    return second_layer.predict(
        timeline.filter(col(SUBMISSION_ID).isNotNull())
    ).withColumn(LABEL, blend)


def _save_or_verify_recipe(spark: SparkSession, path: str, recipe: Recipe) -> None:
    if not files.exists(spark, path):
        files.write_json(spark, path, recipe.describe())
    elif files.read_json(spark, path) != recipe.describe():
        raise ValueError(f"{path} holds another recipe; use a new folder for this one")
