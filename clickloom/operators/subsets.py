"""Derive the state of multiple feature-subset searches from their score reports.

* A subset is *scored* by its latest valid report. *Better* means strictly better in the search's metric direction.
* A scored subset is *dominated* (``beaten`` in column names) if one of its proper subsets scores better.
* A subset *survives* unless it equals or contains a dominated subset.
* A *leaf* is a scored survivor without a surviving proper superset, scored or not.

Containment is resolved with equi-joins on the subsets of the scored sets, which avoids enumerating
the full search space or all pairs of subsets.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_position,
    array_remove,
    arrow_udf,
    bit_get,
    bool_and,
    bool_or,
    call_function,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    max_by,
    negative,
    positive,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from clickloom.functions.columns import indicator, nan_to_null
from clickloom.functions.subset_counting import SUBSET_LOSSES_TYPE, branch_fates
from clickloom.operators.running import (
    PRECEDING_FRAME,
    RunningAggregate,
    prepare_running_aggregates,
)
from clickloom.operators.slices import plan_slices
from clickloom.runtime import truncate_lineage, parallelism

SEARCH_ID = "search_id"
REPORT_ID = "report_id"
_SCORED_KEY = [SEARCH_ID, REPORT_ID]

# Sets up to this size have their subsets enumerated; larger sets are joined on pairs of members instead.
_MAX_ENUMERATED_SIZE = 12

# Searches with more features are counted in branches, one per subset of this many prefix features.
_PREFIX_FEATURE_COUNT = 4


def normalize_names(names: Column | str) -> Column:
    """Remove nulls and duplicates from an array of names and sort it by code point."""
    return sort_array(array_distinct(array_compact(names)))


def format_subset(names: Column | str = "names") -> Column:
    """Format a sorted array of names as a comma-separated ``subset`` column."""
    return array_join(names, ",").alias("subset")


def merit(score: Column | str) -> Column:
    """Normalize the sign of a score so that higher is always better."""
    return when(col("higher_is_better"), positive(score)).otherwise(negative(score))


class SearchStates:
    """Views of the state of ``searches``, derived from their workers' raw ``reports``.

    ``scored`` has one row per search and scored subset, identified by its ``report_id``, with its
    ``names`` and their indices (``members``) in the search's ``offered`` array.
    """

    def __init__(self, searches: DataFrame, reports: DataFrame) -> None:
        self.searches = searches.withColumn(
            "offered", normalize_names("features")
        ).drop("features")
        latest_reports = (
            reports.where(nan_to_null(col("score")).isNotNull())
            .groupBy(SEARCH_ID, normalize_names("features").alias("names"))
            .agg(
                F.max(REPORT_ID).alias(REPORT_ID),
                *(max_by(c, REPORT_ID).alias(c) for c in ("score", "run_seconds")),
            )
        )
        members = transform(
            "names", lambda name: (array_position("offered", name) - 1).cast("int")
        )
        self.scored = truncate_lineage(
            latest_reports.join(self.searches, SEARCH_ID)
            .withColumns(
                {
                    "members": members,
                    "feature_count": size("offered"),
                    "merit": merit("score"),
                }
            )
            .where(array_min("members") >= 0)
            .drop("offered")
            .repartition(REPORT_ID)
        )

    def compared(self) -> DataFrame:
        """Return the scored subsets with ``best_below``, the highest ``merit`` of their scored proper subsets."""
        return self.scored.join(
            self._against_subsets().drop("members", "feature_count"),
            _SCORED_KEY,
            "left",
        )

    def judged(self) -> DataFrame:
        """Return the scored subsets with the ``survives`` and ``is_leaf`` flags.

        Also adds ``open_extensions``, the number of features that can be added without eliminating the
        subset, and the report ids at which it is eliminated (``dies_at``) and runs out of surviving
        extensions (``closed_at``).
        """
        # A set containing all but one member of a dominated set is eliminated if it also has that member.
        elimination_rules = self._beaten.withColumn("last_straw", explode("members"))
        elimination_rules = elimination_rules.select(
            SEARCH_ID,
            "last_straw",
            "beaten_at",
            array_remove("members", col("last_straw")).alias("part"),
        )
        has_member = array_contains("members", col("last_straw"))
        eliminations = (
            self._containing(elimination_rules)
            .groupBy(*_SCORED_KEY, "last_straw", has_member.alias("has_it"))
            .agg(F.min("beaten_at").alias("at"))
            .groupBy(*_SCORED_KEY)
            .agg(
                F.min(when(col("has_it"), col("at"))).alias("dies_at"),
                count_if(~col("has_it")).alias("blocked"),
                F.max(when(~col("has_it"), col("at"))).alias("last_blocked_at"),
            )
        )
        open_extensions = col("feature_count") - size("members") - zeroifnull("blocked")
        status_columns = {
            "open_extensions": open_extensions,
            "closed_at": when(
                open_extensions == 0, greatest(REPORT_ID, "last_blocked_at")
            ),
            "survives": isnull("dies_at"),
            "is_leaf": isnull("dies_at") & (open_extensions == 0),
            "beats_threshold": col("merit") > merit("stop_threshold"),
        }
        return (
            self.scored.join(eliminations, _SCORED_KEY, "left")
            .withColumns(status_columns)
            .drop("blocked", "last_blocked_at")
        )

    def candidates(self) -> DataFrame:
        """Return the ``names`` of each unscored subset whose parents (one feature fewer) are all scored survivors."""
        empty_sets = self.searches.select(
            SEARCH_ID, array().cast("array<int>").alias("members"), size("offered")
        )
        parents = (
            self.judged()
            .where("survives")
            .select(SEARCH_ID, "members", "feature_count")
            .union(empty_sets)
        )
        unused_features = array_except(
            sequence(lit(0), col("feature_count") - 1), "members"
        )
        candidate_sets = (
            parents.where(col("feature_count") > 0)
            .withColumn("added", explode(unused_features))
            .groupBy(
                SEARCH_ID,
                sort_array(array_append("members", col("added"))).alias("members"),
            )
            .agg(count("*").alias("parents"))
            .where(col("parents") == size("members"))
            .join(
                self.scored.select(SEARCH_ID, "members"),
                [SEARCH_ID, "members"],
                "left_anti",
            )
        )
        names = transform("members", lambda position: col("offered")[position])
        return candidate_sets.join(self.searches, SEARCH_ID).select(
            SEARCH_ID, names.alias("names")
        )

    def pruned(self) -> DataFrame:
        """Return the scored survivors with the ``kept_at_threshold`` and ``kept_at_best`` flags.

        Iteratively pruning leaves worse than a cutoff keeps exactly the sets contained in a survivor that is
        unscored or no worse than the cutoff, so a single containment join replaces the iteration.
        """
        survivors = truncate_lineage(self.judged().where("survives"))
        scored_extensions = (
            survivors.withColumn("added", explode("members"))
            .groupBy(SEARCH_ID, array_remove("members", col("added")).alias("members"))
            .agg(count("*").alias("scored_extensions"))
        )
        supersets = survivors.join(
            scored_extensions, [SEARCH_ID, "members"], "left"
        ).select(
            SEARCH_ID,
            "members",
            "merit",
            (col("open_extensions") > zeroifnull("scored_extensions")).alias(
                "has_unscored_extension"
            ),
        )
        superset_stats = (
            self._join_contained(
                supersets, survivors.select(*_SCORED_KEY, col("members").alias("part"))
            )
            .groupBy(*_SCORED_KEY)
            .agg(
                F.max("merit").alias("best_above"),
                bool_or("has_unscored_extension").alias("shielded"),
            )
        )
        best_merits = survivors.groupBy(SEARCH_ID).agg(
            F.max("merit").alias("best_merit")
        )
        cutoffs = {
            "kept_at_threshold": merit("stop_threshold"),
            "kept_at_best": col("best_merit"),
        }
        keep_flags = {
            name: col("shielded") | (col("best_above") >= cutoff)
            for name, cutoff in cutoffs.items()
        }
        return (
            survivors.join(superset_stats, _SCORED_KEY)
            .join(best_merits, SEARCH_ID)
            .withColumns(keep_flags)
        )

    def progress(self) -> DataFrame:
        """Return one row per search with the fraction of surviving subsets scored and whether it should stop.

        ``survivors`` is null if it overflows 64 bits; ``progress`` is still computed.
        """
        conditions = {
            "scored_survivors": col("survives"),
            "leaves": col("is_leaf"),
            "good_leaves": col("is_leaf") & col("beats_threshold"),
        }
        counts = (
            self.judged()
            .groupBy(SEARCH_ID)
            .agg(*(count_if(c).alias(n) for n, c in conditions.items()))
        )
        exact_count = col("subsets").try_cast("decimal(30,0)")
        totals = (
            self._fates(lit(0).cast("long"))
            .where(isnull("lost_at"))
            .groupBy(SEARCH_ID)
            .agg(
                when(bool_and(exact_count.isNotNull()), F.sum(exact_count) - 1)
                .try_cast("bigint")
                .alias("survivors"),
                (F.sum(col("subsets").cast("double")) - 1).alias("roughly"),
            )
        )
        state = (
            self.searches.join(totals, SEARCH_ID)
            .join(counts, SEARCH_ID, "left")
            .fillna(0, list(conditions))
        )
        is_complete = col("scored_survivors") == col("roughly")
        return state.select(
            SEARCH_ID,
            "survivors",
            "scored_survivors",
            try_divide("scored_survivors", "roughly").alias("progress"),
            "leaves",
            "good_leaves",
            (is_complete | (col("good_leaves") >= col("stop_number"))).alias(
                "should_stop"
            ),
        )

    def learning_curve(self) -> DataFrame:
        """Return each search's progress, best score and leaf count after every scored subset.

        A subset is a scored survivor, or a leaf, over one contiguous interval of steps. A cumulative sum of
        the deltas at the interval boundaries computes all steps at once.
        """
        steps = self._replay_changes().groupBy(*_SCORED_KEY)
        steps = steps.agg(
            *(F.sum(name).alias(name) for name in ("scored_survivors", "leaves")),
            *(
                F.min(name).alias(name)
                for name in ("survivors", "merit", "higher_is_better")
            ),
        )
        aggregates = {
            "step": RunningAggregate("sum", lit(1)),
            "scored_survivors": RunningAggregate("sum", col("scored_survivors")),
            "leaves": RunningAggregate("sum", col("leaves")),
            "survivors": RunningAggregate("min", col("survivors")),
            "merit": RunningAggregate("max", col("merit")),
        }
        order = [col(REPORT_ID)]
        accumulate = prepare_running_aggregates(
            steps,
            [SEARCH_ID],
            order,
            aggregates,
            plan_slices(self.scored, [SEARCH_ID], order),
        )
        return accumulate(steps).select(
            SEARCH_ID,
            col("step").cast("int"),
            REPORT_ID,
            (col("scored_survivors") / col("survivors")).alias("progress"),
            merit("merit").alias("best_score"),
            "leaves",
        )

    def _replay_changes(self) -> DataFrame:
        def build_delta(
            step_column: str, scored_survivors: Column, leaves: Column
        ) -> Column:
            return struct(
                col(step_column).alias(REPORT_ID),
                scored_survivors.alias("scored_survivors"),
                leaves.alias("leaves"),
            )

        def survives_at(step_column: str) -> Column:
            return indicator(
                col(step_column).isNotNull()
                & (col("survives") | (col(step_column) < col("dies_at")))
            )

        deltas = array(
            build_delta(REPORT_ID, survives_at(REPORT_ID), lit(0)),
            build_delta("closed_at", lit(0), survives_at("closed_at")),
            build_delta("dies_at", -survives_at(REPORT_ID), -survives_at("closed_at")),
        )
        count_deltas = (
            self.judged()
            .select(SEARCH_ID, inline(deltas))
            .where(col(REPORT_ID).isNotNull())
        )
        search_space_size = (F.pow(lit(2), "feature_count") - 1).alias("survivors")
        scores = self.scored.select(
            *_SCORED_KEY, "merit", "higher_is_better", search_space_size
        )
        eliminations = self._fates(col("beaten_at")).groupBy(
            SEARCH_ID, col("lost_at").alias(REPORT_ID)
        )
        eliminations = eliminations.agg(
            F.sum(col("subsets").cast("double")).alias("lost")
        )
        # Survivors after a step = subsets never eliminated (nulls sort first) + those eliminated later - the empty set.
        descending = [-col(REPORT_ID)]
        aggregates = {"later": RunningAggregate("sum", col("lost"), PRECEDING_FRAME)}
        slices = plan_slices(self.scored, [SEARCH_ID], descending)
        add_remaining_count = prepare_running_aggregates(
            eliminations, [SEARCH_ID], descending, aggregates, slices
        )
        survivor_counts = add_remaining_count(eliminations).where(
            col(REPORT_ID).isNotNull()
        )
        survivor_counts = survivor_counts.select(
            *_SCORED_KEY, (col("later") - 1).alias("survivors")
        )
        return count_deltas.unionByName(scores, True).unionByName(survivor_counts, True)

    def _fates(self, eliminated_at: Column) -> DataFrame:
        """Count each search's ``subsets`` by elimination step (``lost_at``), which is null for survivors.

        ``eliminated_at`` gives the step of each dominated set. A search is split into branches, one per subset of its
        prefix features, and each dominated set is replicated to the branches that contain its prefix members. In a small
        search the prefix covers all features, so a branch is a single subset, eliminated by the earliest matching set.
        The branches of a large search are counted in separate tasks.
        """
        is_small = col("feature_count") <= _MAX_ENUMERATED_SIZE
        prefix_size = when(is_small, col("feature_count")).otherwise(
            _PREFIX_FEATURE_COUNT
        )

        def to_bitmask(position: Column) -> Column:
            return call_function("shiftleft", lit(1), position)

        prefix_mask = aggregate(
            F.filter("members", lambda x: x < prefix_size),
            lit(0),
            lambda acc, x: acc + to_bitmask(x),
        )
        dominated = self._beaten.select(
            SEARCH_ID,
            "feature_count",
            "members",
            eliminated_at.alias("at"),
            prefix_mask.alias("head"),
        )
        all_searches = self.searches.select(
            SEARCH_ID, size("offered").alias("feature_count"), lit(0).alias("head")
        )
        branch_mask = explode(sequence(lit(0), to_bitmask(prefix_size) - 1))
        branch_rows = dominated.unionByName(all_searches, True).withColumn(
            "branch", branch_mask
        )
        branch_rows = branch_rows.where(
            col("branch").bitwiseAND(col("head")) == col("head")
        )

        enumerated = (
            branch_rows.where(is_small)
            .groupBy(SEARCH_ID, "branch")
            .agg(F.min("at").alias("lost_at"))
        )
        suffix = transform(
            F.filter("members", lambda x: x >= prefix_size), lambda x: x - prefix_size
        ).alias("rest")
        eliminations = sort_array(
            collect_list(when(col("at").isNotNull(), struct("at", suffix)))
        )
        branches = branch_rows.where(~is_small).repartition(
            parallelism(self.scored.sparkSession), SEARCH_ID, "branch"
        )
        branches = branches.groupBy(SEARCH_ID, "branch", "feature_count").agg(
            eliminations.alias("losses")
        )
        counts = arrow_udf(branch_fates, from_arrow_type(SUBSET_LOSSES_TYPE))(
            col("feature_count") - prefix_size, col("losses")
        )
        branch_counts = branches.select(SEARCH_ID, counts.alias("fates")).select(
            SEARCH_ID, inline("fates")
        )
        return branch_counts.union(enumerated.select(SEARCH_ID, "lost_at", lit("1")))

    @cached_property
    def _beaten(self) -> DataFrame:
        """The dominated sets, computed once and shared by all views."""
        return truncate_lineage(
            self._against_subsets().where(col("beaten_at").isNotNull())
        )

    @cached_property
    def _has_large_sets(self) -> bool:
        return self.scored.where(size("members") > _MAX_ENUMERATED_SIZE).count() > 0

    def _against_subsets(self) -> DataFrame:
        """Compare scored sets with their scored proper subsets.

        ``beaten_at`` is the first report id at which both the set and a better subset had been scored.
        """
        subsets = self.scored.selectExpr(
            SEARCH_ID,
            "members AS part",
            "merit AS part_merit",
            f"{REPORT_ID} AS part_report",
        )
        dominated_at = when(
            col("part_merit") > col("merit"), greatest(REPORT_ID, "part_report")
        )
        return (
            self._containing(subsets)
            .where(col("part_report") != col(REPORT_ID))
            .groupBy(*_SCORED_KEY, "members", "feature_count")
            .agg(
                F.max("part_merit").alias("best_below"),
                F.min(dominated_at).alias("beaten_at"),
            )
        )

    def _containing(self, subsets: DataFrame) -> DataFrame:
        return self._join_contained(
            self.scored.select(*_SCORED_KEY, "members", "feature_count", "merit"),
            subsets,
        )

    def _join_contained(self, supersets: DataFrame, subsets: DataFrame) -> DataFrame:
        """Join each scored set (``members``) to the rows of the same search whose non-empty ``part`` it contains."""
        is_small = size("members") <= _MAX_ENUMERATED_SIZE
        small_set_matches = (
            supersets.where(is_small)
            .withColumn(
                "_mask", expr("explode(sequence(1, shiftleft(1, size(members)) - 1))")
            )
            .withColumn(
                "part",
                F.filter("members", lambda _, index: bit_get("_mask", index) == 1),
            )
            .drop("_mask")
            .join(subsets, [SEARCH_ID, "part"])
        )
        if not self._has_large_sets:
            return small_set_matches
        boundary_keys = {"_first": array_min("part"), "_last": array_max("part")}
        large_set_matches = (
            supersets.where(~is_small)
            .withColumn("_first", explode("members"))
            .withColumn(
                "_last",
                explode(F.filter("members", lambda member: member >= col("_first"))),
            )
            .join(subsets.withColumns(boundary_keys), [SEARCH_ID, *boundary_keys])
            .where(size(array_except("part", "members")) == 0)
            .drop(*boundary_keys)
        )
        return small_set_matches.unionByName(large_set_matches)
