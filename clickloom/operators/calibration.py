"""Probability calibration: comparing predicted probabilities with observed download rates.

AUC measures only ranking. Class weights preserve the ranking but inflate every probability, which
matters when a probability is used to price a click.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, inline, lit, struct

from clickloom.functions.columns import sum_columns, indicator, valid_probability
from clickloom.schema import LABEL

# Downloads are rare, so the bands are narrowest near 0.
DEFAULT_EDGES = (0.0, 0.001, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.5, 1.0)


def calibration_bands(
    df: DataFrame,
    scores: Mapping[str, Column],
    edges: Sequence[float] = DEFAULT_EDGES,
    label: str = LABEL,
) -> DataFrame:
    """Return the predicted and observed download rates and mean squared error per score and non-empty band.

    Bands are half-open, ``[start, end)``, except the last, which is closed. Each score uses only rows with a label and
    a probability in [0, 1]. All scores share one pass, and each task shuffles at most one row per score and band.
    """
    if (
        len(edges) < 2
        or (edges[0], edges[-1]) != (0, 1)
        or any(low >= high for low, high in pairwise(edges))
    ):
        raise ValueError("edges must rise from 0 to 1")
    named_scores = (
        struct(
            lit(name).alias("score_name"),
            valid_probability(score.cast("double")).alias("score"),
        )
        for name, score in scores.items()
    )
    score, outcome = col("score"), col("outcome")
    valid_df = df.select(
        col(label).cast("int").alias("outcome"), inline(array(*named_scores))
    ).dropna()
    band = sum_columns(indicator(score >= edge) for edge in edges[:-1]) - 1
    edge_array = lit(list(map(float, edges)))
    bounds = edge_array[col("band")].alias("band_start"), edge_array[
        col("band") + 1
    ].alias("band_end")
    return (
        valid_df.withColumn("band", band)
        .groupBy("score_name", "band", *bounds)
        .agg(
            count("*").alias("clicks"),
            F.sum(outcome).alias("downloads"),
            avg(score).alias("predicted_rate"),
            avg(outcome).alias("observed_rate"),
            avg((score - outcome) ** 2).alias("squared_error"),
        )
    )


def undo_class_weight(probability: Column, positive_weight: float) -> Column:
    """Correct a probability for the class weight used in training by dividing its odds by ``positive_weight``."""
    return probability / (probability + positive_weight * (1 - probability))
