"""Group sizes for many key sets at once, without scanning or shuffling the log for each.

Low-cardinality key sets are rolled up from one aggregation and joined back. The others are counted with window
functions, after one shuffle on a shared key.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, lit, xxhash64

from clickloom.functions.columns import named
from clickloom.operators.event_log import EventLog
from clickloom.operators.joins import max_broadcast_rows, lookup
from clickloom.operators.slices import SLICE
from clickloom.runtime import Transform, chain_transforms, materialize, repartition_by

KeySets = Mapping[str, Sequence[str]]


def group_sizes(log: EventLog, key_sets: KeySets) -> Transform:
    """Build a transform that adds one column per named key set with the row count of each event's group."""
    broadcastable = (
        {} if _shared_keys(key_sets) else _select_broadcastable_key_sets(log, key_sets)
    )
    transforms = []
    remaining = {
        name: keys for name, keys in key_sets.items() if name not in broadcastable
    }
    while remaining:
        [(most_common_key, _)] = Counter(
            key for keys in remaining.values() for key in keys
        ).most_common(1)
        transforms.append(
            _sizes_by_window(
                log,
                {
                    name: remaining.pop(name)
                    for name in list(remaining)
                    if most_common_key in remaining[name]
                },
            )
        )
    return chain_transforms([*transforms, *_sizes_by_lookup(log, broadcastable)])


def _shared_keys(key_sets: KeySets) -> list[str]:
    return sorted(set.intersection(*map(set, key_sets.values())))


def _select_broadcastable_key_sets(log: EventLog, key_sets: KeySets) -> KeySets:
    """Estimate cardinalities in one scan and return key sets whose summaries together fit the broadcast budget."""
    estimates = (
        approx_count_distinct(xxhash64(*map(named, keys)), 0.2)
        for keys in key_sets.values()
    )
    cardinalities = log.rows.agg(*estimates).first()
    return {
        name: keys
        for (name, keys), count in zip(key_sets.items(), cardinalities)
        if count * len(key_sets)
        <= max_broadcast_rows(log.rows.sparkSession, len(keys) + 1)
    }


def _sizes_by_lookup(log: EventLog, key_sets: KeySets) -> list[Transform]:
    if not key_sets:
        return []
    columns = sorted({key for keys in key_sets.values() for key in keys})
    base_counts_df = log.rows.groupBy(*columns).agg(F.count("*").alias("_size"))
    grouped = base_counts_df.groupingSets(
        sorted({tuple(sorted(keys)) for keys in key_sets.values()}), *columns
    )
    sizes_df = materialize(
        grouped.agg(F.grouping_id().alias("_left_out"), F.sum("_size").alias("_size"))
    )
    cardinalities = Counter(dict(sizes_df.groupBy("_left_out").count().collect()))

    def build_lookup(name: str, keys: Sequence[str]) -> Transform:
        grouping_id = sum(
            1 << bit
            for bit, column in enumerate(reversed(columns))
            if column not in keys
        )
        summary_df = sizes_df.filter(col("_left_out") == grouping_id).select(
            *keys, col("_size").alias(name)
        )
        return lookup(
            log.rows, summary_df, keys, log.ids, most_rows=cardinalities[grouping_id]
        )

    return [build_lookup(name, keys) for name, keys in key_sets.items()]


def _sizes_by_window(log: EventLog, key_sets: KeySets) -> Transform:
    """Count with windows, salting hot keys into slices. Synthetic rows carry each group's count from other slices."""
    shared_keys = _shared_keys(key_sets)
    id_hash = [xxhash64(*log.ids)]
    slices = log.slices(shared_keys, id_hash)
    extra_keys = {
        name: [key for key in keys if key not in shared_keys]
        for name, keys in key_sets.items()
    }
    synthetic_dfs = []
    if slices:
        hot_df = slices.assign(log.rows.filter(slices.is_hot), id_hash)
        all_extra_keys = sorted({key for keys in extra_keys.values() for key in keys})
        base_counts_df = materialize(
            hot_df.groupBy(*shared_keys, SLICE, *all_extra_keys).agg(
                F.count("*").alias("_size")
            )
        )
        for name, keys in key_sets.items():
            other_slices_count = F.sum("_size").over(Window.partitionBy(*keys)) - col(
                "_size"
            )
            slice_counts_df = base_counts_df.groupBy(*keys, SLICE).agg(
                F.sum("_size").alias("_size")
            )
            synthetic_dfs.append(
                slice_counts_df.select(*keys, SLICE, other_slices_count.alias(name))
            )

    def transform(df: DataFrame) -> DataFrame:
        df = slices.assign(df, id_hash).withColumns(dict.fromkeys(key_sets, lit(1)))
        df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            synthetic_dfs,
            df,
        )
        df = repartition_by(
            df, [*shared_keys, SLICE] if slices else shared_keys, slices.tasks
        )
        # In this order, a key set that is a prefix of another reuses its sort.
        for name in sorted(extra_keys, key=extra_keys.get, reverse=True):
            df = df.withColumn(
                name,
                F.sum(name).over(
                    Window.partitionBy(*shared_keys, SLICE, *extra_keys[name])
                ),
            )
        return df.filter(col(log.ids[0]).isNotNull()).drop(SLICE)

    return transform
