"""Hyperparameters and presets for the boosted-tree models."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from clickloom.runtime import register_module_by_value
from clickloom.schema import DEFAULT_SEED

register_module_by_value(__name__)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for training one model.

    ``positive_weight`` is the weight of a positive relative to a negative; None balances the classes.
    ``row_share`` and ``feature_share`` are the fractions of clicks and features sampled for each tree.
    ``leaf_penalty`` is the L2 regularization term that shrinks leaf values towards 0.

    Boosting stops early after ``patience`` consecutive trees without a higher holdout AUC, and keeps the best round.

    Every feature is discretized into at most ``max_bins`` bins, regardless of dataset size. The edges are computed
    from at most ``bin_sample`` distinct training rows; the trees are then trained on all rows.

    With ``overlap_trees``, a tree's upper splits are chosen while the preceding few are still growing, which takes
    one pass over the data per tree. Without it, trees are grown sequentially, at one pass per level.
    """

    depth: int
    rate: float
    positive_weight: float | None
    max_trees: int = 2000
    patience: int = 50
    max_bins: int = 255
    bin_sample: int = 50_000
    min_leaf_rows: int = 1
    leaf_penalty: float = 1.0
    row_share: float = 1.0
    feature_share: float = 1.0
    overlap_trees: bool = True
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        counts = (
            self.depth,
            self.max_trees,
            self.patience,
            self.bin_sample,
            self.min_leaf_rows,
        )
        if (
            min(
                *counts,
                self.rate,
                self.leaf_penalty,
                self.row_share,
                self.feature_share,
            )
            <= 0
        ):
            raise ValueError("counts, rate, leaf_penalty and shares must be positive")
        if not 2 <= self.max_bins <= 255:
            raise ValueError("max_bins must be from 2 to 255")


# The three standard models. The class weights suit logs with a few downloads per thousand clicks.
PRESETS = {
    "depth3": BoostingSettings(depth=3, rate=0.1, positive_weight=200, max_bins=100),
    "depth4": BoostingSettings(depth=4, rate=0.0054, positive_weight=640),
    "depth5": BoostingSettings(depth=5, rate=0.01, positive_weight=640, max_trees=100),
}

# The depth3 preset with subsampling and a minimum leaf size to reduce overfitting.
BAGGED = replace(PRESETS["depth3"], min_leaf_rows=100, row_share=0.7, feature_share=0.9)


def configure_models(
    config: Mapping[str, Mapping[str, Any] | None],
) -> dict[str, BoostingSettings]:
    """Build settings from ``{preset name: overrides}``. Unknown names are logged and skipped."""
    for name in config:
        if name not in PRESETS:
            logger.warning(
                "skipping unknown model %r; known models are %s",
                name,
                ", ".join(PRESETS),
            )
    return {
        name: replace(PRESETS[name], **(overrides or {}))
        for name, overrides in config.items()
        if name in PRESETS
    }
