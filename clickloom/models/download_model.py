"""A fitted model and its list of input features."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from clickloom.models.binning import Edges, distinct_bins, feature_values, to_bins
from clickloom.models.trees import Forest, Split, Tree, sigmoid
from clickloom.runtime import register_module_by_value
from clickloom.sources import files

register_module_by_value(__name__)

# Models with at most this many bin combinations score rows from a precomputed lookup table.
_MOST_TABULATED = 2**16


@dataclass(frozen=True)
class DownloadModel:
    """Predict the probability that a click leads to a download. Scoring needs no join or shuffle."""

    features: tuple[str, ...]
    edges: Edges
    prior: float
    trees: tuple[Tree, ...]

    @property
    def tree_count(self) -> int:
        """The number of trees in the model. After early stopping, this is the round with the best holdout AUC."""
        return len(self.trees)

    def first_trees(self, count: int) -> DownloadModel:
        """Return the model truncated to its first ``count`` trees."""
        return replace(self, trees=self.trees[:count])

    def probability(self) -> Column:
        """Return a download probability column for a batch or streaming DataFrame that has the feature columns."""
        edges = self.edges
        prior = self.prior
        forest = Forest(self.trees)
        shape = [len(col_edges) + 1 for col_edges in edges]
        if math.prod(shape) <= _MOST_TABULATED:
            lookup = sigmoid(
                prior
                + forest.predict(np.indices(shape, np.uint8).reshape(len(shape), -1))
            ).reshape(shape)

            def probability(*columns: pa.Array) -> pa.Array:
                return pa.array(
                    lookup[
                        tuple(to_bins([column.to_numpy() for column in columns], edges))
                    ]
                )

        else:

            def probability(*columns: pa.Array) -> pa.Array:
                bins, inverse = distinct_bins(columns, edges)
                return pa.array(sigmoid(prior + forest.predict(bins))[inverse])

        return arrow_udf(probability, "double")(*feature_values(self.features))

    def predict(self, df: DataFrame, name: str = "probability") -> DataFrame:
        """Add the download probability as column ``name``."""
        return df.withColumn(name, self.probability())

    def save(self, spark: SparkSession, path: str) -> None:
        """Atomically write the model and its feature list to a new JSON file."""
        files.write_json(
            spark,
            path,
            asdict(
                replace(self, edges=tuple(col_edges[1:] for col_edges in self.edges))
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DownloadModel:
        """Read a saved model."""
        payload = files.read_json(spark, path)
        trees = (
            Tree(
                number,
                tuple(tuple(Split(*split) for split in level) for level in levels),
                tuple(values),
            )
            for number, levels, values in payload["trees"]
        )
        edges = tuple((-np.inf, *col_edges) for col_edges in payload["edges"])
        return cls(tuple(payload["features"]), edges, payload["prior"], tuple(trees))
