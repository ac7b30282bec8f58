"""Queries for evaluating and blending model predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.functions.columns import valid_probability
from clickloom.models import stacking
from clickloom.operators import auc
from clickloom.operators.calibration import DEFAULT_EDGES, calibration_bands
from clickloom.queries import common
from clickloom.queries.common import SCORE_COLUMNS
from clickloom.runtime import new_workspace
from clickloom.schema import CATEGORY_COLUMNS, LABEL, ROW_ID, SUBMISSION_ID
from clickloom.sources.tables import read_table, write_submission

BLEND_WEIGHTS = {"score_a": 1, "score_b": 1, "score_c": 2}


def _auc_sql(scores_sql: str, keys: str) -> str:
    """Build SQL that computes AUC per key with the rank-sum formula, ignoring rows with a null ``score`` or label."""
    return f"""
SELECT {keys}, count(*) FILTER (is_attributed AND usable) AS positives,
    count(*) FILTER (NOT is_attributed AND usable) AS negatives,
    (sum(mid_rank) FILTER (is_attributed AND usable) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
    FROM (SELECT *, score IS NOT NULL AND is_attributed IS NOT NULL AS usable FROM ({scores_sql}))
    WINDOW w AS (PARTITION BY {keys}, usable ORDER BY score))
GROUP BY {keys}"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact AUC of each external model's valid predictions."""
    return auc.roc_auc(read_table(spark, data_dir, "model_scores"), _valid_scores())


ROC_AUC_SQL = _auc_sql(
    """SELECT score_name, is_attributed, if(raw BETWEEN 0 AND 1, raw, NULL) AS score
    FROM model_scores UNPIVOT INCLUDE NULLS (raw FOR score_name IN (score_a, score_b, score_c))""",
    "score_name",
)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each external model's AUC to within 0.002, without shuffling the scores."""
    return auc.approximate_auc(
        read_table(spark, data_dir, "model_scores"), _valid_scores()
    )


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed download rates per external model and probability band."""
    return calibration_bands(
        read_table(spark, data_dir, "model_scores"), _valid_scores()
    )


CALIBRATION_REPORT_SQL = f"""
WITH bands AS (
    SELECT band::INT AS band, edges[band + 1] AS band_start, edges[band + 2] AS band_end
    FROM (SELECT edges, unnest(range(len(edges) - 1)) AS band FROM (SELECT {list(DEFAULT_EDGES)}::DOUBLE[] AS edges)))
SELECT score_name, band, band_start, band_end, count(*) AS clicks, count(*) FILTER (is_attributed) AS downloads,
    avg(score) AS predicted_rate, downloads / clicks AS observed_rate,
    avg((score - is_attributed::INT) ** 2) AS squared_error
FROM (FROM model_scores UNPIVOT (score FOR score_name IN (score_a, score_b, score_c)))
JOIN bands ON score >= band_start AND (score < band_end OR score = 1 AND band_end = 1)
WHERE is_attributed IS NOT NULL GROUP BY score_name, band, band_start, band_end"""


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate AUC, to screen features before an expensive search."""
    clicks_df = common.train_clicks(spark, data_dir)
    features_df = common.with_calendar(
        common.with_features(
            clicks_df, ip_clicks=common.IP_CLICKS, next_gap=common.NEXT_APP_GAP
        )
    )
    scores = {
        name: col(name) for name in (*CATEGORY_COLUMNS, "hour", "ip_clicks", "next_gap")
    }
    return auc.roc_auc(features_df, scores, few_values=True).withColumnRenamed(
        "score_name", "feature"
    )


SINGLE_FEATURE_AUC_SQL = _auc_sql(
    f"""FROM (
        SELECT is_attributed, ip, app, device, os, channel, hour({common.LOCAL_TIME_SQL}) AS hour,
            count(*) OVER (PARTITION BY ip) AS ip_clicks, {common.gap_sql("ip, app")} AS next_gap
        FROM train_clicks)
    UNPIVOT INCLUDE NULLS (score FOR feature IN (ip, app, device, os, channel, hour, ip_clicks, next_gap))""",
    "feature",
)


def blend_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search blend weights for the three predictions in steps of 0.25, scored by exact AUC."""
    blends_df = stacking.compare_blends(
        read_table(spark, data_dir, "model_scores"), SCORE_COLUMNS, total_weight=4
    )
    weight_cols = (
        col("weights")[index].alias(name.replace("score", "weight"))
        for index, name in enumerate(SCORE_COLUMNS)
    )
    return blends_df.select(*weight_cols, "rows_used", "auc", "is_best")


_BLENDS_SQL = """
    SELECT a::INT AS weight_a, b::INT AS weight_b, (4 - a - b)::INT AS weight_c, is_attributed,
        (weight_a * score_a + weight_b * score_b + weight_c * score_c) / 4 AS score
    FROM (SELECT a, unnest(range(5 - a)) AS b FROM range(5) AS first_weight(a))
    LEFT JOIN model_scores ON len([raw FOR raw IN [score_a, score_b, score_c] IF raw BETWEEN 0 AND 1]) = 3"""

BLEND_WEIGHT_SEARCH_SQL = f"""
SELECT weight_a, weight_b, weight_c, positives + negatives AS rows_used, auc,
    coalesce(auc = max(auc) OVER (), false) AS is_best
FROM ({_auc_sql(_BLENDS_SQL, "weight_a, weight_b, weight_c")})"""


def weighted_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the three predictions for each row with a submission ID and write the submission file."""
    scores_df = read_table(spark, data_dir, "model_scores").filter(
        col(SUBMISSION_ID).isNotNull()
    )
    blended_df = scores_df.select(
        ROW_ID, SUBMISSION_ID, stacking.weighted_blend(BLEND_WEIGHTS).alias(LABEL)
    )
    write_submission(blended_df, new_workspace(spark, "submission"))
    return blended_df


WEIGHTED_BLEND_SQL = """
SELECT row_id, click_id,
    list_avg([score FOR score IN [score_a, score_b, score_c, score_c] IF score BETWEEN 0 AND 1]) AS is_attributed
FROM model_scores WHERE click_id IS NOT NULL"""


def _valid_scores() -> dict[str, Column]:
    return {name: valid_probability(col(name)) for name in SCORE_COLUMNS}
