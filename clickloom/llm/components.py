"""Connected components by alternating star steps (Kiveris et al., "Connected components in MapReduce", 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from clickloom.runtime import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given a two-column edge list, return ``doc_id`` and ``component_id``, the smallest id in its component.

    Component roots are omitted from the output. The iteration count is logarithmic in component size. To handle skew,
    high-degree nodes only go through partial aggregations and joins that adaptive query execution (AQE) can split.
    """
    src, dst = (pairs[name] for name in pairs.columns)
    edges = pairs.filter(src != dst).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_large_star(materialize(_small_star(edges))))
    return edges.toDF("doc_id", "component_id")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's smallest lower neighbour, materialized because AQE cannot split a join on an aggregate."""
    return materialize(
        edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("lowest"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its smallest neighbour."""
    joined = edges.join(_min_neighbours(edges), col("high") == col("node"))
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to its smallest lower neighbour, if it has one."""
    joined = edges.join(_min_neighbours(edges), col("low") == col("node"), "left")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return degrees.filter((col("is_high") == 1) & (col("links") > 1)).isEmpty()
