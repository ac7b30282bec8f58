"""Test feature operators against brute-force results on a small click log of edge cases."""

import math
import random

import pytest
from pyspark.sql.functions import array, explode

from clickloom import (
    ClickGap,
    CustomFeature,
    EventLog,
    GroupAggregate,
    PythonReducer,
    Reducer,
    RollingAggregate,
    SpectralSpread,
    add_features,
)
from clickloom.operators.definitions import AGGREGATORS, SUM_BASED_AGGREGATORS
from clickloom.operators.periodicity import normalized_bins
from clickloom.operators.reducers import ENTROPY
from tests import brute_force
from tests.support import assert_same_values, at, collect_rows

SCHEMA = "log_pos long, ip long, app int, huge long, price double, is_attributed boolean, click_time timestamp"


@pytest.fixture(scope="module")
def awkward_rows():
    """Return rows with a hot IP key, duplicate timestamps, timestamps on window boundaries, and nulls."""
    rng = random.Random(5)
    times = [
        None,
        0,
        0.000001,
        59.999999,
        60,
        60,
        60,
        60,
        60,
        120,
        600,
        -1_509_984_000.5,
    ]
    return [
        {
            "log_pos": position,
            "ip": rng.choice([1, 1, 1, 2, None, position]),
            "app": rng.choice([None, 0, 3, 3, 7, -2, 65_535]),
            "huge": rng.choice(
                [None, 4_294_967_295, 4_294_967_294, 2**53 - rng.randrange(3)]
            ),
            "price": rng.choice([None, math.nan, 0.1, -2.5, round(rng.random(), 6)]),
            "is_attributed": rng.choice([None, True, False, False]),
            "click_time": at(
                rng.choice([*times, *(rng.randrange(700) for _ in range(9))])
            ),
        }
        for position in rng.sample(range(-100, 10_000), 260)
    ]


@pytest.fixture
def check(spark, awkward_rows, either_path):
    def assert_matches_brute_force(features):
        log = EventLog(
            spark.createDataFrame(awkward_rows, SCHEMA).checkpoint(), "log_pos"
        )
        result = add_features(log, features).toArrow().to_pylist()
        assert len(result) == len(awkward_rows)
        for feature in features:
            actual = {row["log_pos"]: row[feature.default_name] for row in result}
            assert_same_values(
                actual,
                brute_force.compute_feature_values(awkward_rows, feature),
                feature,
            )

    return assert_matches_brute_force


def test_group_aggregates(check):
    features = [
        GroupAggregate("ip", name, column)
        for name in AGGREGATORS
        for column in ("app", "price")
    ]
    check(
        [*features, GroupAggregate(["ip", "app"]), GroupAggregate("ip", ENTROPY, "app")]
    )


@pytest.mark.parametrize(
    "key_sets",
    [["ip", ["app", "ip"], ["ip", "huge", "app"]], ["ip", "app", ["huge", "app"]]],
)
def test_group_counts_for_multiple_key_sets(check, key_sets):
    check(list(map(GroupAggregate, key_sets)))


def test_features_that_share_a_shuffle(check):
    group_features = [GroupAggregate("ip", name, "app") for name in AGGREGATORS]
    check(
        [
            *group_features,
            GroupAggregate(["app", "ip"]),
            RollingAggregate("ip", 2),
            ClickGap(["ip", "app"]),
        ]
    )


def test_rolling_aggregates_with_multiple_window_sizes(check):
    names = [name for name in AGGREGATORS if name not in ("median", "nunique")]
    check(
        [
            RollingAggregate("ip", minutes, name, "app")
            for name in names
            for minutes in (1, 7)
        ]
    )


def test_rolling_moments_of_floats_and_large_integers(check):
    check(
        [
            RollingAggregate("ip", 2, name, column)
            for name in SUM_BASED_AGGREGATORS
            for column in ("price", "huge")
        ]
    )


@pytest.mark.parametrize("strictly_earlier", [False, True])
def test_rolling_moments_preserve_precision_across_magnitudes(
    spark, awkward_rows, either_path, strictly_earlier
):
    rng = random.Random(6)
    price_generators = [
        lambda: rng.uniform(1e-12, 3e-12),
        lambda: 1e15 + rng.randrange(4),
        lambda: rng.choice([None, 0.0, 0.0, 10 ** rng.uniform(-12, 15)]),
    ]
    rows = [
        row
        | {
            "log_pos": 3 * row["log_pos"] + index,
            "ip": index,
            "price": generate_price(),
        }
        for index, generate_price in enumerate(price_generators)
        for row in awkward_rows[:150]
    ]
    features = [
        RollingAggregate("ip", 2, name, "price", strictly_earlier)
        for name in SUM_BASED_AGGREGATORS
    ]
    result = add_features(
        EventLog(spark.createDataFrame(rows, SCHEMA).checkpoint(), "log_pos"), features
    ).collect()
    for feature in features:
        actual = {row.log_pos: row[feature.default_name] for row in result}
        assert_same_values(
            actual,
            brute_force.compute_feature_values(rows, feature),
            feature,
            abs_tol=0,
        )


def test_strictly_earlier_windows_exclude_current_timestamp(check):
    check(
        [
            RollingAggregate("ip", 2, name, "is_attributed", strictly_earlier=True)
            for name in SUM_BASED_AGGREGATORS
        ]
    )


@pytest.mark.parametrize(
    ("aggregator", "column"),
    [
        *((agg, "app") for agg in ("median", "rank", "nunique", ENTROPY)),
        ("median", "price"),
        ("rank", "log_pos"),
    ],
    ids=str,
)
def test_rolling_aggregates_requiring_all_window_values(check, aggregator, column):
    check([RollingAggregate("ip", 2, aggregator, column)])


def test_python_reducer_supports_group_and_rolling_aggregates(check):
    mode = PythonReducer("mode", lambda values, counts: values[counts.argmax()])
    check([GroupAggregate("ip", mode, "app"), RollingAggregate("ip", 2, mode, "app")])


def test_grouping_key_can_be_aggregated(check):
    check(
        [
            RollingAggregate("app", 1, "nunique", "app"),
            GroupAggregate(["app", "app"], "median", "app"),
        ]
    )


def test_click_gaps_with_small_and_large_shifts(check):
    check(
        [
            *(ClickGap("ip", shift) for shift in (-1, 1, -2, 9, -40)),
            ClickGap(["ip", "app"], 1, encoded=False),
        ]
    )


def test_spectral_spread(check):
    check([SpectralSpread("ip"), SpectralSpread("app", 3)])


def make_event_log(spark, rows):
    clicks = [
        (position, ip, app, at(seconds))
        for position, (ip, app, seconds) in enumerate(rows)
    ]
    return EventLog(
        spark.createDataFrame(
            clicks, "log_pos long, ip long, app long, click_time timestamp"
        ),
        "log_pos",
    )


def test_timestamp_ties_window_boundaries_and_gap_encoding(spark):
    log = make_event_log(
        spark,
        [(1, 10, 0), (1, 10, 0), (1, 20, 10), (1, 30, 60), (1, 10, 70), (1, 20, 600)],
    )
    features = {
        "count": RollingAggregate("ip", 1),
        "sum": RollingAggregate("ip", 1, "sum", "app"),
        "next": ClickGap("ip"),
        "previous": ClickGap("ip", 1),
    }
    assert collect_rows(
        add_features(log, features).orderBy("log_pos").select(*features)
    ) == [
        (1, 10, 10, 0),
        (2, 20, 20, 10),
        (3, 40, 60, 0),
        (2, 50, 20, -40),
        (2, 40, 540, 0),
        (1, 20, 0, -520),
    ]


def test_constant_values_have_exactly_zero_variance_and_entropy(spark):
    log = make_event_log(
        spark,
        [
            (1, 5, 0),
            (1, 4_000_000_001, 1),
            *((1, 4_000_000_003, 100 + n) for n in range(7)),
        ],
    )
    features = {
        name: RollingAggregate("ip", 1, agg, "app")
        for name, agg in (("var", "var"), ("entropy", ENTROPY))
    }
    result = add_features(log, features | {"std": GroupAggregate("app", "std", "app")})
    assert set(
        collect_rows(result.filter("log_pos > 2").select("var", "entropy", "std"))
    ) == {(0.0, 0.0, 0.0)}


def test_variance_handles_product_overflow(spark):
    log = make_event_log(spark, [(1, 10**18 + offset, offset) for offset in range(12)])
    variances = add_features(
        log, {"var": RollingAggregate("ip", 1, "var", "app")}
    ).filter("log_pos = 11")
    assert variances.first()["var"] == pytest.approx(13.0)


def test_series_are_gap_filled_and_normalized(spark):
    log = make_event_log(
        spark, [(1, 0, seconds) for seconds in (20, 20, 39.9, 80, 99, 600, None)]
    )
    bins = (
        normalized_bins(log, ["ip"], 10)
        .orderBy("bucket_start", "bin_no")
        .select("bin_no", "clicks", "normalized")
    )
    assert collect_rows(bins) == [
        (1, 3, 1.0),
        (2, 0, -5 / 7),
        (3, 0, -5 / 7),
        (4, 2, 3 / 7),
        (0, 1, 0.0),
    ]


def test_custom_reducer_supports_group_and_rolling_aggregates(spark):
    distinct_sum = Reducer(
        "distinct_sum", lambda value, count: [value], lambda total: total
    )
    log = make_event_log(
        spark, [(1, 2, 0), (1, 2, 1), (1, 5, 30), (1, None, 61), (1, 9, 200)]
    )
    features = [
        GroupAggregate("ip", distinct_sum, "app"),
        RollingAggregate("ip", 1, distinct_sum, "app"),
    ]
    result = add_features(log, features).orderBy("log_pos").drop(*log.rows.columns)
    assert collect_rows(result) == [(16, 2), (16, 2), (16, 7), (16, 5), (16, 9)]


def test_empty_log_returns_no_rows(spark):
    features = [
        GroupAggregate("ip", "median", "app"),
        RollingAggregate("ip", 1, "median", "app"),
        SpectralSpread("ip"),
    ]
    assert (
        add_features(make_event_log(spark, []), [*features, ClickGap("ip")]).collect()
        == []
    )


def test_feature_names_allow_special_characters_and_overwrite_columns(spark):
    features = {
        "a.b `c`": GroupAggregate("ip"),
        "app": GroupAggregate("ip", "max", "app"),
        "é": GroupAggregate("app"),
    }
    result = add_features(make_event_log(spark, [(1, 4, 0), (1, 6, 1)]), features).drop(
        "click_time"
    )
    assert result.columns == ["log_pos", "ip", *features]
    assert collect_rows(result, "log_pos") == [(0, 1, 2, 6, 1), (1, 1, 2, 6, 1)]


@pytest.mark.parametrize(
    "generate",
    [
        lambda log, keys: log.rows.filter("log_pos > 0").select("log_pos", "app"),
        lambda log, keys: log.rows.select("log_pos", explode(array("app", "ip"))),
        lambda log, keys: log.rows,
    ],
    ids=["drops-a-row", "doubles-rows", "several-columns"],
)
def test_custom_feature_must_return_one_value_per_row(spark, generate):
    with pytest.raises(ValueError, match="careless must"):
        add_features(
            make_event_log(spark, [(1, 4, 0), (1, 6, 1)]),
            [CustomFeature("ip", "careless", generate)],
        )


@pytest.mark.parametrize(
    "define",
    [
        lambda: GroupAggregate([]),
        lambda: GroupAggregate("ip", "mean"),
        lambda: GroupAggregate("ip", "average", "app"),
        lambda: RollingAggregate("ip", 0),
        lambda: RollingAggregate("ip", 1, "max", "app", strictly_earlier=True),
        lambda: ClickGap("ip", 0),
        lambda: SpectralSpread("ip", 0),
    ],
)
def test_rejects_invalid_feature_definitions(define):
    with pytest.raises(ValueError):
        define()


def test_rejects_timestamp_ntz(spark):
    with pytest.raises(ValueError, match="must be a timestamp"):
        EventLog(
            spark.range(1).selectExpr("id", "timestamp_ntz'2025-01-01' AS click_time"),
            "id",
        )


def test_default_names():
    assert GroupAggregate(["app", "ip"]).default_name == "count_by_app_ip"
    assert RollingAggregate("ip", 5, "count", "os").default_name == "5T_os_count_by_ip"
    assert ClickGap(["ip", "app"]).default_name == "next_click_by_ip_app"
    assert SpectralSpread("ip").default_name == "10Min_fourrier_by_ip"
