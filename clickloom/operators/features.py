"""Add any combination of features to an event log."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from clickloom.functions.columns import named
from clickloom.operators.custom import custom_feature
from clickloom.operators.definitions import (
    ClickGap,
    CustomFeature,
    Feature,
    GroupAggregate,
    PythonReducer,
    Reducer,
    RollingAggregate,
    SpectralSpread,
)
from clickloom.operators.event_log import EventLog
from clickloom.operators.gaps import click_gaps
from clickloom.operators.group_sizes import group_sizes
from clickloom.operators.groups import group_aggregates, group_median
from clickloom.operators.order_statistics import rolling_of_values, rolling_rank
from clickloom.operators.periodicity import spread_feature
from clickloom.operators.reducers import (
    group_reduce,
    group_reduce_in_python,
    rolling_reduce,
)
from clickloom.operators.rolling import rolling_aggregates
from clickloom.runtime import (
    Transform,
    chain_transforms,
    repartition_by,
    run_concurrently,
)

Features = Mapping[str, Feature] | Iterable[Feature]

# These compute all features of one key set together; the other operators take one feature at a time.
_SHARED_OPERATORS = (group_aggregates, rolling_aggregates, click_gaps)
_ORDERED_FEATURE_TYPES = (RollingAggregate, ClickGap)


def add_features(log: EventLog, features: Features) -> DataFrame:
    """Return the log's rows with one column per feature, replacing any existing column of the same name.

    If the order-dependent features have keys in common, rows with non-hot values of those keys are shuffled once,
    and the features that include the keys share that shuffle. Only hot-key rows are sliced separately per operator.
    """
    features = by_name(features)
    temp_names = {name: f"_feature{index}" for index, name in enumerate(features)}
    remaining = {temp_names[name]: feature for name, feature in features.items()}
    shared_keys, shuffle_group = _find_shuffle_group(remaining)
    df = (
        _apply_shuffle_group(
            log, shared_keys, {name: remaining.pop(name) for name in shuffle_group}
        )
        if shuffle_group
        else log.rows
    )
    return df.transform(_prepare(log, remaining)).select(
        *(named(column) for column in log.rows.columns if column not in features),
        *(col(temp_name).alias(name) for name, temp_name in temp_names.items()),
    )


def by_name(features: Features) -> dict[str, Feature]:
    """Return the features keyed by name, using their default names unless given a mapping."""
    if isinstance(features, Mapping):
        return dict(features)
    return {feature.default_name: feature for feature in features}


def shuffle_keys(features: Mapping[str, Feature]) -> dict[str, frozenset[str]]:
    """Return each feature's keys, or the smallest subset for which it can reuse an ordered feature's shuffle."""
    keys = {name: frozenset(feature.keys) for name, feature in features.items()}
    shareable = [
        name
        for name, feature in features.items()
        if _get_operator(feature) in _SHARED_OPERATORS
    ]
    window_keys = dict.fromkeys(
        keys[name]
        for name in shareable
        if isinstance(features[name], _ORDERED_FEATURE_TYPES)
    )
    return keys | {
        name: min(
            filter(keys[name].issuperset, window_keys), key=len, default=keys[name]
        )
        for name in shareable
    }


def _find_shuffle_group(features: Mapping[str, Feature]) -> tuple[list[str], list[str]]:
    """Return the keys common to all ordered features, and the names of features that can share a shuffle on them."""
    window_keys = [
        set(feature.keys)
        for feature in features.values()
        if isinstance(feature, _ORDERED_FEATURE_TYPES)
    ]
    shared_keys = set.intersection(*window_keys) if window_keys else set()
    batch_keys = {
        name: (_get_operator(feature), frozenset(feature.keys))
        for name, feature in features.items()
    }
    shuffle_group = [
        name
        for name, (operator, keys) in batch_keys.items()
        if operator in _SHARED_OPERATORS and shared_keys <= keys
    ]
    return sorted(shared_keys), (
        shuffle_group
        if shared_keys and len({batch_keys[name] for name in shuffle_group}) > 1
        else []
    )


def _apply_shuffle_group(
    log: EventLog, shared_keys: list[str], features: Mapping[str, Feature]
) -> DataFrame:
    slices = log.slices(shared_keys, [lit(0)])
    non_hot_log = EventLog(
        log.rows.filter(~slices.is_hot),
        log.ids,
        log.time,
        log.row_count,
        whole_keys=shared_keys,
    )
    df = repartition_by(non_hot_log.rows, shared_keys, slices.tasks).transform(
        _prepare(non_hot_log, features)
    )
    if not slices:
        return df
    hot_log = EventLog(log.rows.filter(slices.is_hot), log.ids, log.time, log.row_count)
    return df.unionByName(hot_log.rows.transform(_prepare(hot_log, features)))


def _prepare(log: EventLog, features: Mapping[str, Feature]) -> Transform:
    return chain_transforms(
        run_concurrently(
            log.rows.sparkSession,
            lambda prepare: prepare(),
            _preparations(log, features),
        )
    )


def _preparations(
    log: EventLog, features: Mapping[str, Feature]
) -> list[Callable[[], Transform]]:
    batches = defaultdict(dict)
    for name, feature in sorted(
        features.items(), key=lambda item: _execution_order(item[1])
    ):
        batches[_get_operator(feature), tuple(sorted(feature.keys))][name] = feature
    # If several key sets only need a row count, compute them together to share scans.
    count_only = [
        batch_key
        for batch_key, batch in batches.items()
        if all(spec == GroupAggregate(spec.keys) for spec in batch.values())
    ]
    count_only = [
        batch_key for batch_key in count_only if not log.keeps_whole(batch_key[1])
    ]
    count_key_sets = (
        {
            name: batch_key[1]
            for batch_key in count_only
            for name in batches.pop(batch_key)
        }
        if len(count_only) > 1
        else {}
    )
    preparations = []
    for (operator, keys), batch in batches.items():
        if operator in _SHARED_OPERATORS:
            preparations.append(partial(operator, log, keys, batch))
        else:
            preparations.extend(
                partial(operator, log, name, feature) for name, feature in batch.items()
            )
    return (
        [*preparations, partial(group_sizes, log, count_key_sets)]
        if count_key_sets
        else preparations
    )


def _execution_order(feature: Feature) -> tuple[bool, int]:
    """Order windows before joins to shuffle narrower rows, and smaller key sets first so their shuffle is reused."""
    return not isinstance(feature, _ORDERED_FEATURE_TYPES), len(feature.keys)


def _get_operator(feature: Feature) -> Callable[..., Transform]:
    match feature:
        case GroupAggregate(aggregator="median"):
            return group_median
        case GroupAggregate(aggregator=Reducer()):
            return group_reduce
        case GroupAggregate(aggregator=PythonReducer()):
            return group_reduce_in_python
        case GroupAggregate():
            return group_aggregates
        case RollingAggregate(aggregator="median" | PythonReducer()):
            return rolling_of_values
        case RollingAggregate(aggregator="rank"):
            return rolling_rank
        case RollingAggregate(aggregator="nunique" | Reducer()):
            return rolling_reduce
        case RollingAggregate():
            return rolling_aggregates
        case ClickGap():
            return click_gaps
        case SpectralSpread():
            return spread_feature
        case CustomFeature():
            return custom_feature
    raise TypeError(f"not a feature: {feature!r}")
