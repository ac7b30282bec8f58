"""Reporting queries across feature-subset searches. See ``clickloom.operators.subsets`` for terminology."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnull,
    size,
    try_divide,
    when,
)

from clickloom.functions.columns import nan_to_null
from clickloom.operators.subsets import (
    REPORT_ID,
    SEARCH_ID,
    SearchStates,
    format_subset,
)
from clickloom.plans.ledger import ScoreLedger, validate_reports
from clickloom.runtime import new_workspace
from clickloom.sources.tables import read_table
from clickloom.streaming.replay import DEFAULT_DELIVERIES, delivery_number

# Enumerates each search's subsets as bitmasks and derives survivors and leaves by pairwise comparison.
_SEARCH_SPACE_SQL = """
WITH searches AS (
    SELECT *, list_sort(list_distinct(features)) AS offered, if(higher_is_better, 1, -1) AS direction
    FROM feature_searches),
valid AS (
    SELECT search_id, report_id, score, run_seconds, offered, direction, list_sort(list_distinct(r.features)) AS names
    FROM subset_scores r JOIN searches USING (search_id)
    WHERE NOT isnan(score) AND len(names) > 0 AND list_has_all(offered, names)),
scored AS (
    SELECT search_id, names, array_to_string(names, ',') AS subset, report_id, score, run_seconds,
        score * direction AS merit, count(DISTINCT report_id) OVER (PARTITION BY search_id, names) AS reports,
        list_sum([1::BIGINT << (list_position(offered, name) - 1) FOR name IN names])::BIGINT AS mask
    FROM valid QUALIFY row_number() OVER (PARTITION BY search_id, names ORDER BY report_id DESC) = 1),
beaten AS (
    SELECT DISTINCT search_id, whole.mask FROM scored whole JOIN scored part USING (search_id)
    WHERE whole.mask & part.mask = part.mask AND part.merit > whole.merit),
survivors AS (
    SELECT * FROM (SELECT search_id, unnest(range(1, 1::BIGINT << len(offered))) AS mask FROM searches) space
    LEFT JOIN scored USING (search_id, mask)
    WHERE NOT EXISTS (SELECT 1 FROM beaten b WHERE b.search_id = space.search_id AND space.mask & b.mask = b.mask)),
judged AS (
    SELECT *, EXISTS (SELECT 1 FROM survivors v WHERE v.search_id = s.search_id AND v.mask = s.mask) AS survives,
        (SELECT count(*) FROM survivors v WHERE v.search_id = s.search_id AND v.mask & s.mask = s.mask) = 1 AS is_leaf,
        merit > stop_threshold * direction AS beats_threshold
    FROM scored s JOIN searches USING (search_id))"""


def record_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert worker reports into a persisted score ledger, one batch at a time in arrival order."""
    searches_df, reports_df = _read_search_tables(spark, data_dir)
    ledger = ScoreLedger(spark, new_workspace(spark, "ledger"))
    batch_col = delivery_number(reports_df, REPORT_ID)
    for batch_id in range(DEFAULT_DELIVERIES):
        ledger.record(searches_df, reports_df.filter(batch_col == batch_id))
    return ledger.read().select(
        SEARCH_ID, format_subset(), "score", REPORT_ID, "reports"
    )


RECORD_SCORES_SQL = f"{_SEARCH_SPACE_SQL} SELECT search_id, subset, score, report_id, reports FROM scored"


def rejected_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports that fail validation with their rejection reason, for debugging the workers that sent them."""
    searches_df, reports_df = _read_search_tables(spark, data_dir)
    validated_df = validate_reports(searches_df, reports_df.dropDuplicates([REPORT_ID]))
    return validated_df.filter(col("reason").isNotNull()).select(
        REPORT_ID, SEARCH_ID, "reason"
    )


REJECTED_REPORTS_SQL = """
SELECT DISTINCT report_id, search_id, CASE
    WHEN s.features IS NULL THEN 'unknown_search'
    WHEN coalesce(list_count(r.features), 0) = 0 THEN 'no_features'
    WHEN NOT list_has_all(s.features, r.features) THEN 'unknown_feature'
    WHEN score IS NULL OR isnan(score) THEN 'no_score' END AS reason
FROM subset_scores r LEFT JOIN feature_searches s USING (search_id) WHERE reason IS NOT NULL"""


def surviving_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each scored subset survives or is eliminated by a smaller subset."""
    subsets_df = _states(spark, data_dir).judged()
    return subsets_df.select(
        SEARCH_ID,
        format_subset(),
        size("names").alias("subset_size"),
        "score",
        "survives",
    )


SURVIVING_SUBSETS_SQL = f"""{_SEARCH_SPACE_SQL}
SELECT search_id, subset, len(names)::INT AS subset_size, score, survives FROM judged"""


def candidate_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate subsets that each search can evaluate next."""
    return (
        _states(spark, data_dir)
        .candidates()
        .select(SEARCH_ID, format_subset(), size("names").alias("subset_size"))
    )


CANDIDATE_SUBSETS_SQL = f"""{_SEARCH_SPACE_SQL}
SELECT search_id,
    array_to_string([offered[bit + 1] FOR bit IN range(len(offered)) IF (mask >> bit) & 1 = 1], ',') AS subset,
    bit_count(mask)::INT AS subset_size
FROM survivors s JOIN searches USING (search_id)
WHERE score IS NULL AND NOT EXISTS (
    SELECT 1 FROM survivors parent WHERE parent.search_id = s.search_id AND parent.score IS NULL
    AND s.mask & parent.mask = parent.mask AND bit_count(parent.mask) = bit_count(s.mask) - 1)"""


def leaf_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's leaf subsets, which are used to train the first-layer models."""
    return (
        _states(spark, data_dir)
        .judged()
        .filter("is_leaf")
        .select(SEARCH_ID, format_subset(), "score", "beats_threshold")
    )


LEAF_SUBSETS_SQL = f"{_SEARCH_SPACE_SQL} SELECT search_id, subset, score, beats_threshold FROM judged WHERE is_leaf"


def selection_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each search's progress and whether its stopping criterion is met."""
    return _states(spark, data_dir).progress()


SELECTION_PROGRESS_SQL = f"""{_SEARCH_SPACE_SQL}
SELECT search_id, count(v.mask) AS survivors, count(v.score) AS scored_survivors,
    count(v.score) / nullif(count(v.mask), 0) AS progress, count(*) FILTER (is_leaf) AS leaves,
    count(*) FILTER (is_leaf AND beats_threshold) AS good_leaves,
    count(v.mask) = count(v.score) OR good_leaves >= s.stop_number AS should_stop
FROM searches s LEFT JOIN survivors v USING (search_id) LEFT JOIN judged USING (search_id, mask)
GROUP BY search_id, s.stop_number"""


def prune_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the survivors that remain after pruning weak leaves, at the stop threshold and at the best score."""
    return (
        _states(spark, data_dir)
        .pruned()
        .select(
            SEARCH_ID, format_subset(), "score", "kept_at_threshold", "kept_at_best"
        )
    )


def search_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each search's learning curve by replaying it step by step."""
    return _states(spark, data_dir).learning_curve()


def feature_representation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the searches, scored subsets, scored survivors and leaves that include each feature, per model."""
    states = _states(spark, data_dir)
    search_features_df = states.searches.select(
        "model_name", explode("offered").alias("feature")
    )
    subset_features_df = states.judged().select(
        "model_name", explode("names").alias("feature"), "survives", "is_leaf"
    )
    return (
        search_features_df.unionByName(subset_features_df, allowMissingColumns=True)
        .groupBy("model_name", "feature")
        .agg(
            count_if(isnull("survives")).alias("searches"),
            count("survives").alias("scored_subsets"),
            count_if("survives").alias("scored_survivors"),
            count_if("is_leaf").alias("leaves"),
        )
    )


FEATURE_REPRESENTATION_SQL = f"""{_SEARCH_SPACE_SQL}
SELECT offer.model_name, feature, count(DISTINCT offer.search_id) AS searches, count(score) AS scored_subsets,
    count(*) FILTER (survives) AS scored_survivors, count(*) FILTER (is_leaf) AS leaves
FROM (SELECT search_id, model_name, unnest(offered) AS feature FROM searches) offer
LEFT JOIN judged ON judged.search_id = offer.search_id AND list_contains(names, feature)
GROUP BY ALL"""


def model_run_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the run time spent per score improvement, by model and subset size."""
    improvement_count = count_if(
        isnull("best_below") | (col("merit") > col("best_below"))
    )
    total_seconds = F.sum(
        when(nan_to_null(col("run_seconds")) >= 0, col("run_seconds"))
    )
    return (
        _states(spark, data_dir)
        .compared()
        .groupBy("model_name", size("names").alias("subset_size"))
        .agg(
            count("*").alias("scored_subsets"),
            improvement_count.alias("improving"),
            total_seconds.alias("total_seconds"),
            try_divide(total_seconds, improvement_count).alias(
                "seconds_per_improvement"
            ),
        )
    )


MODEL_RUN_COST_SQL = f"""{_SEARCH_SPACE_SQL},
compared AS (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM scored part WHERE part.search_id = s.search_id
        AND s.mask & part.mask = part.mask AND part.mask <> s.mask AND part.merit >= s.merit) AS improves
    FROM scored s JOIN searches USING (search_id))
SELECT model_name, len(names)::INT AS subset_size, count(*) AS scored_subsets, count(*) FILTER (improves) AS improving,
    sum(run_seconds) FILTER (run_seconds >= 0 AND NOT isnan(run_seconds)) AS total_seconds,
    total_seconds / nullif(improving, 0) AS seconds_per_improvement
FROM compared GROUP BY model_name, subset_size"""


def _read_search_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "feature_searches"), read_table(
        spark, data_dir, "subset_scores"
    )


def _states(spark: SparkSession, data_dir: str) -> SearchStates:
    return SearchStates(*_read_search_tables(spark, data_dir))
