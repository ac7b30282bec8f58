"""Tests for feature subset search: batch reports, the score ledger and live search with stubbed scores."""

import itertools
import math
import random

import pyarrow.parquet as pq
import pytest

from clickloom.operators.subsets import SearchStates
from clickloom.plans.ledger import ScoreLedger
from clickloom.plans.search import FeatureSearch, StopRule
from clickloom.queries import searches as jobs
from tests.brute_force import SearchSpace
from tests.support import large_table_settings, collect_rows, session_settings

SEARCH_SCHEMA = "search_id long, features array<string>, higher_is_better boolean, stop_number int, stop_threshold double"
REPORT_SCHEMA = "report_id long, search_id long, features array<string>, score double, run_seconds double"

# {a,c} scores worse than {a}, which also rules out its superset {a,b,c}; {b,c} ties with {b} and survives.
SCORES = {"a": 0.70, "b": 0.60, "c": 0.55, "ab": 0.80, "ac": 0.65, "bc": 0.60}


def make_search_states(spark, features, scores, threshold=0.80):
    reports = [
        (report_id, 1, list(names), score, 1.0)
        for report_id, (names, score) in enumerate(scores.items())
    ]
    search_df = spark.createDataFrame(
        [(1, list(features), True, 1, threshold)], SEARCH_SCHEMA
    )
    return SearchStates(search_df, spark.createDataFrame(reports, REPORT_SCHEMA))


def subsets(df):
    return {"".join(row.names) for row in df.select("names").collect()}


def test_completed_search_has_expected_state(spark):
    states = make_search_states(spark, "abc", SCORES)
    assert subsets(states.judged().filter("NOT survives")) == {"ac"}
    assert subsets(states.judged().filter("is_leaf")) == {"ab", "bc"}
    assert subsets(states.pruned().filter("kept_at_threshold")) == {"a", "b", "ab"}
    assert subsets(states.candidates()) == set()
    assert collect_rows(states.progress()) == [(1, 5, 5, 1.0, 2, 0, True)]


def test_new_feature_reopens_completed_search(spark):
    states = make_search_states(spark, "abcd", SCORES)
    assert subsets(states.candidates()) == {"d"}
    assert collect_rows(states.progress()) == [(1, 11, 5, 5 / 11, 0, 0, False)]


def test_handles_subsets_and_search_spaces_too_large_to_enumerate(spark):
    names = tuple(f"f{i:02}" for i in range(60))
    states = make_search_states(
        spark, names, {names[:1]: 0.7, names[:40]: 0.6, names[:50]: 0.9, names[1:]: 0.5}
    )
    status_df = states.judged().selectExpr("size(names) AS size", "survives", "is_leaf")
    assert collect_rows(status_df, "size") == [
        (1, True, False),
        (40, False, False),
        (50, False, False),
        (59, True, True),
    ]
    assert states.progress().first().survivors == 2**60 - 1 - 2**20


def test_counts_survivors_with_many_dominated_pairs(spark):
    """Dominated pairs are adjacent cells in a 10x6 grid, so row-by-row dynamic programming can count survivors."""
    names = {
        (row, column): f"f{row}{column}" for row in range(10) for column in range(6)
    }
    adjacent_pairs = [
        pair for pair in itertools.combinations(names, 2) if math.dist(*pair) < 2
    ]
    scores = {(name,): 0.7 for name in names.values()} | {
        tuple(map(names.get, pair)): 0.6 for pair in adjacent_pairs
    }
    counts = {0: 1}
    for _ in range(10):
        masks = (mask for mask in range(64) if not mask & mask << 1)
        counts = {
            mask: sum(
                n
                for prev, n in counts.items()
                if not prev & (mask | mask << 1 | mask >> 1)
            )
            for mask in masks
        }
    states = make_search_states(spark, names.values(), scores)
    assert (
        len(adjacent_pairs) == 194
        and states.progress().first().survivors == sum(counts.values()) - 1
    )
    last_step = states.learning_curve().filter(f"step = {len(scores)}").first()
    assert last_step.progress == pytest.approx(
        60 / (sum(counts.values()) - 1), rel=1e-12
    )


def replayed(searches, reports):
    """Yield (search, features, sign, steps) for each search.

    Steps hold the latest valid report per subset as (report ID, names, signed score), ordered by report ID.
    """
    for search in searches:
        features = set(search["features"]) - {None}
        sign = 1 if search["higher_is_better"] else -1
        latest = {}
        for report in sorted(reports, key=lambda report: report["report_id"]):
            names = frozenset(report["features"] or ()) - {None}
            score = report["score"]
            has_score = score is not None and not math.isnan(score)
            if (
                report["search_id"] == search["search_id"]
                and names
                and names <= features
                and has_score
            ):
                latest[names] = (report["report_id"], names, sign * score)
        yield search, features, sign, sorted(latest.values())


def expected_curves(searches, reports):
    for search, features, sign, steps in replayed(searches, reports):
        for step, (report_id, _, _) in enumerate(steps, 1):
            space = SearchSpace(
                features,
                {names: signed_score for _, names, signed_score in steps[:step]},
            )
            progress = len(space.scored_survivors) / len(space.survivors)
            yield search["search_id"], step, report_id, progress, sign * max(
                space.merits.values()
            ), len(space.leaves())


def expected_pruning(searches, reports):
    for search, features, sign, steps in replayed(searches, reports):
        space = SearchSpace(
            features, {names: signed_score for _, names, signed_score in steps}
        )
        best_score = max(
            (space.merits[names] for names in space.scored_survivors), default=0
        )
        retained_sets = [
            space.pruned(threshold)
            for threshold in (sign * search["stop_threshold"], best_score)
        ]
        for names in space.scored_survivors:
            flags = (names in retained for retained in retained_sets)
            yield search["search_id"], ",".join(sorted(names)), sign * space.merits[
                names
            ], *flags


@pytest.fixture(scope="module")
def unruly_data(spark, tmp_path_factory):
    """Write random searches with out-of-order, duplicate, tied and invalid score reports, and return the directory."""
    rng = random.Random(11)
    data_dir = tmp_path_factory.mktemp("searches")
    names = ["a", "A", "b", "é", "z", None]
    searches = [(i, rng.choices(names, k=i % 9), i % 2 == 0, 1, 0.5) for i in range(40)]
    scores = [0.3, 0.5, 0.5, 0.6, 0.7, None, math.nan]
    reports = [
        (
            report_id,
            rng.randrange(42),
            rng.choices(names, k=rng.randrange(5)),
            rng.choice(scores),
            1.0,
        )
        for report_id in range(1_500)
    ]
    spark.createDataFrame(searches, SEARCH_SCHEMA).write.parquet(
        f"{data_dir}/feature_searches.parquet"
    )
    spark.createDataFrame(reports + reports[:50], REPORT_SCHEMA).write.parquet(
        f"{data_dir}/subset_scores.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("data", ["small_data", "unruly_data"])
def test_learning_curve_and_pruning_match_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    tables = [
        pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in ("feature_searches", "subset_scores")
    ]
    with session_settings(spark, large_table_settings(slice_rows=9)):
        assert sorted(
            collect_rows(jobs.search_learning_curve(spark, data_dir))
        ) == sorted(expected_curves(*tables))
    assert sorted(collect_rows(jobs.prune_subsets(spark, data_dir))) == sorted(
        expected_pruning(*tables)
    )


def test_ledger_is_order_independent_and_idempotent(spark, tmp_path):
    searches_df = spark.createDataFrame([(1, ["a", "b"], True, 1, 0.8)], SEARCH_SCHEMA)
    early_reports = [
        (1, 1, ["a"], 0.9, 1.0),
        (2, 1, ["b", None, "a", "b"], 0.5, 1.0),
        (3, 2, ["a"], 0.1, 1.0),
    ]
    late_reports = [
        (4, 1, ["a"], 0.6, 1.0),
        (5, 1, ["a"], math.nan, 1.0),
        (6, 1, ["A"], 0.2, 1.0),
        (7, 1, [None], 0.2, 1.0),
    ]
    for batch in (
        late_reports + late_reports,
        early_reports + late_reports[:1],
        early_reports,
    ):
        ScoreLedger(spark, str(tmp_path)).record(
            searches_df, spark.createDataFrame(batch, REPORT_SCHEMA)
        )

    ledger = ScoreLedger(spark, str(tmp_path))
    assert collect_rows(ledger.read(), "names") == [
        (1, ["a"], 0.6, 4, 2),
        (1, ["a", "b"], 0.5, 2, 1),
    ]
    reasons = dict(collect_rows(ledger.rejected().select("report_id", "reason")))
    assert reasons == {
        3: "unknown_search",
        5: "no_score",
        6: "unknown_feature",
        7: "no_features",
    }


def test_live_search_resumes_without_rescoring(spark, tmp_path):
    scorer_calls = []

    def scorer(names):
        scorer_calls.append("".join(names))
        return SCORES["".join(names)]

    FeatureSearch(spark, str(tmp_path)).run(scorer, "ab", StopRule(max_scores=1))
    search = FeatureSearch(spark, str(tmp_path)).run(scorer, "c")
    assert sorted(scorer_calls) == sorted(SCORES)
    assert search.leaves() == [["a", "b"], ["b", "c"]]
    # The first run had only three possible subsets, whereas the learning curve uses all features at every step.
    resumed_progress = [2 / 7, 3 / 7, 4 / 7, 4 / 5, 1.0]
    saved_trials = collect_rows(
        search.trials().orderBy("step").select("run_no", "progress")
    )
    assert saved_trials == [
        (1, 1 / 3),
        *((2, progress) for progress in resumed_progress),
    ]
    assert [
        row.progress
        for row in search.states().learning_curve().orderBy("step").collect()
    ] == [1 / 7, *resumed_progress]


def test_live_search_stops_early_when_leaf_meets_threshold(spark, tmp_path):
    search = FeatureSearch(spark, str(tmp_path), higher_is_better=False)
    search.run(
        lambda names: -SCORES["".join(names)],
        "abc",
        StopRule(leaves=1, threshold=-0.75),
    )
    assert search.leaves() == [["a", "b"]]
    assert search.candidates() == [["b", "c"]]


def test_stopping_mid_level_does_not_lose_or_duplicate_scores(spark, tmp_path):
    scorer_calls = []

    def scorer(names):
        scorer_calls.append("".join(names))
        return (SCORES | {"ab": 0.9}).get(scorer_calls[-1], 0.5)

    FeatureSearch(spark, str(tmp_path)).run(scorer, "abc")
    assert scorer_calls == ["a", "b", "c", "ab", "ac"]
    trials_df = (
        FeatureSearch(spark, str(tmp_path))
        .run(scorer, "d", StopRule(threshold=1))
        .trials()
    )
    assert [
        "".join(trial.features) for trial in trials_df.orderBy("step").collect()
    ] == scorer_calls
    assert len(set(scorer_calls)) == len(scorer_calls)


def test_scores_before_a_failure_are_saved(spark, tmp_path):
    with pytest.raises(KeyError):
        FeatureSearch(spark, str(tmp_path)).run(lambda names: SCORES[names[0]], "abz")
    assert FeatureSearch(spark, str(tmp_path)).scores == {
        frozenset("a"): 0.7,
        frozenset("b"): 0.6,
    }


def test_live_search_matches_brute_force(spark, tmp_path):
    rng = random.Random(2)
    all_subsets = (
        frozenset(names)
        for size in range(1, 5)
        for names in itertools.combinations("abcd", size)
    )
    scores = {
        names: round(0.1 * len(names) + 0.2 * rng.random(), 1) for names in all_subsets
    }
    search = FeatureSearch(spark, str(tmp_path))
    for _ in range(5):
        search.run(
            lambda names: scores[frozenset(names)],
            "abcd",
            StopRule(threshold=1, max_scores=3),
        )
        space = SearchSpace("abcd", search.scores)
        assert set(map(frozenset, search.candidates())) == space.candidates()
        assert set(map(frozenset, search.leaves())) == space.leaves()
        assert search.progress() == len(space.scored_survivors) / len(space.survivors)
