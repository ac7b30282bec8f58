"""Execution of user-defined features, with two example implementations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from clickloom.functions.columns import named
from clickloom.operators.definitions import CustomFeature, GroupAggregate
from clickloom.operators.event_log import EventLog
from clickloom.operators.groups import group_aggregates
from clickloom.operators.running import with_row_numbers
from clickloom.runtime import Transform, materialize


def custom_feature(log: EventLog, name: str, feature: CustomFeature) -> Transform:
    """Run the user's function once, check for exactly one value per event, and return a transform that joins them."""
    generated_df = feature.generate(log, feature.keys, **feature.arguments)
    value_columns = [column for column in generated_df.columns if column not in log.ids]
    if len(value_columns) != 1 or not set(log.ids) <= set(generated_df.columns):
        raise ValueError(
            f"{feature.kind} must return {', '.join(log.ids)} and one value column"
        )
    values = materialize(
        generated_df.select(*log.ids, named(value_columns[0]).alias(name))
    )

    expected = log.rows.select(*log.ids, lit(1).alias("_owed"))
    diff_df = (
        expected.union(values.select(*log.ids, lit(-1)))
        .groupBy(*log.ids)
        .agg(F.sum("_owed").alias("_owed"))
    )
    mismatch_count = diff_df.filter(col("_owed") != 0).count()
    if mismatch_count:
        raise ValueError(
            f"{feature.kind} must give one value per row, but fails to for {mismatch_count} rows"
        )
    return lambda df: df.join(values, list(log.ids), "left")


def position_in_group(log: EventLog, keys: Sequence[str]) -> DataFrame:
    """Return each event's 1-based row number within its group, with null timestamps sorted last."""
    order = [isnull(log.time), *log.order]
    return with_row_numbers(log.rows, "_place", order, keys, first=1).select(
        *log.ids, "_place"
    )


def share_of_group(log: EventLog, keys: Sequence[str], aggregated: str) -> DataFrame:
    """Return, for each event, the fraction of its group that has the same value in ``aggregated``."""
    subgroup_size = GroupAggregate([*keys, aggregated])
    group_size = GroupAggregate(keys)
    add_count = group_aggregates(log, subgroup_size.keys, {"_alike": subgroup_size})
    add_total = group_aggregates(log, group_size.keys, {"_whole": group_size})
    return add_total(add_count(log.rows)).select(
        *log.ids, (col("_alike") / col("_whole")).alias("_share")
    )
