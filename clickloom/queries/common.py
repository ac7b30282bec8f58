"""Inputs, features and SQL fragments shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.functions.clock import day_and_hour
from clickloom.models.settings import PRESETS
from clickloom.models.training import HELD_OUT, fit_model
from clickloom.operators.definitions import ClickGap, Feature, GroupAggregate
from clickloom.operators.event_log import EventLog
from clickloom.operators.features import add_features
from clickloom.operators.sampling import holdout_flag
from clickloom.plans.ingest import ingest_logs
from clickloom.runtime import new_workspace
from clickloom.schema import LABEL, LOG_POSITION, TIME
from clickloom.sources.tables import read_table
from clickloom.store.feature_store import FeatureStore

DEVICE_KEYS = ("ip", "device", "os")
SCORE_COLUMNS = ("score_a", "score_b", "score_c")

# Row-level features that do not depend on other clicks.
CLICK_FEATURES = ("app", "device", "os", "channel", "hour")
STANDARD_MODEL = PRESETS["depth3"]

IP_CLICKS = GroupAggregate("ip")
IP_APP_CLICKS = GroupAggregate(["ip", "app"])
APP_CHANNEL_CLICKS = GroupAggregate(["app", "channel"])
NEXT_APP_GAP = ClickGap(["ip", "app"])


def train_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training click log."""
    return read_table(spark, data_dir, "train_clicks")


def read_click_logs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the training, test and supplement click logs."""
    return [
        read_table(spark, data_dir, f"{name}_clicks")
        for name in ("train", "test", "supplement")
    ]


def with_calendar(clicks: DataFrame) -> DataFrame:
    """Add local day and hour columns."""
    return clicks.withColumns(day_and_hour(col(TIME)))


def with_features(clicks: DataFrame, **features: Feature) -> DataFrame:
    """Add feature columns to a single click log."""
    return add_features(EventLog(clicks, LOG_POSITION), features)


def build_feature_table(clicks: DataFrame, **features: Feature) -> DataFrame:
    """Compute features for a single click log and return only the log position and feature columns."""
    return with_features(clicks, **features).select(LOG_POSITION, *features)


def build_feature_store(spark: SparkSession, data_dir: str) -> FeatureStore:
    """Ingest the three click logs into a new feature store."""
    return ingest_logs(*read_click_logs(spark, data_dir), new_workspace(spark, "store"))


def labelled_with_holdout(
    spark: SparkSession, data_dir: str, **derived: Feature
) -> DataFrame:
    """Return the labelled clicks with calendar columns, the ``derived`` features and a holdout flag."""
    clicks = train_clicks(spark, data_dir)
    labelled_df = with_calendar(with_features(clicks, **derived)).filter(
        col(LABEL).isNotNull()
    )
    return labelled_df.withColumn(HELD_OUT, holdout_flag(clicks, LOG_POSITION))


def fit_and_save_model(
    spark: SparkSession, data_dir: str, features: Sequence[str], **derived: Feature
) -> str:
    """Fit the standard model on the training log, save it and return its path."""
    path = new_workspace(spark, "model")
    fit_model(
        labelled_with_holdout(spark, data_dir, **derived), features, STANDARD_MODEL
    ).save(spark, path)
    return path


LOCAL_TIME_SQL = "timezone('Asia/Shanghai', click_time::TIMESTAMPTZ)"
SECONDS_SQL = "floor(epoch_us(click_time) / 1e6)::BIGINT"
CALENDAR_SQL = (
    f"day({LOCAL_TIME_SQL})::TINYINT AS day, hour({LOCAL_TIME_SQL})::TINYINT AS hour"
)

SESSION_SPANS_SQL = f"""
session_clicks AS (
    SELECT *, {LOCAL_TIME_SQL}::DATE AS local_date,
        CASE WHEN hour({LOCAL_TIME_SQL}) <= 14 THEN 1 WHEN hour({LOCAL_TIME_SQL}) <= 19 THEN 2 ELSE 3 END AS session_no
    FROM test_clicks WHERE hour({LOCAL_TIME_SQL}) IN (12, 13, 14, 17, 18, 19, 21, 22, 23)),
spans AS (
    SELECT local_date, session_no, min(click_time) AS span_start, max(click_time) AS span_end
    FROM session_clicks GROUP BY ALL)"""

IN_SPAN_SQL = (
    "EXISTS (SELECT 1 FROM spans WHERE click_time BETWEEN span_start AND span_end)"
)

TIMELINE_SQL = f"""{SESSION_SPANS_SQL},
merged AS (
    SELECT 'train' AS role, * FROM train_clicks
    UNION ALL BY NAME SELECT 'test' AS role, * EXCLUDE (local_date, session_no) FROM session_clicks
    UNION ALL BY NAME SELECT 'context' AS role, * FROM supplement_clicks
    WHERE click_time IS NOT NULL AND NOT {IN_SPAN_SQL}),
timeline AS (
    SELECT row_number() OVER (ORDER BY role <> 'train', if(role <> 'train', click_time, NULL), log_pos) - 1 AS row_id,
        role, log_pos, ip, app, device, os, channel, click_time, {CALENDAR_SQL}, is_attributed, click_id
    FROM merged)"""


def null_if_no_time_sql(expression: str) -> str:
    """Build SQL that evaluates to ``expression``, or to NULL when ``click_time`` is null."""
    return f"CASE WHEN click_time IS NOT NULL THEN {expression} END"


def gap_sql(keys: str, shift: int = -1, tiebreaker: str = "log_pos") -> str:
    """Build SQL for the encoded time gap between clicks with the same keys."""
    shifted_seconds = f"{'lead' if shift < 0 else 'lag'}({SECONDS_SQL}, {abs(shift)})"
    window = (
        f"PARTITION BY {keys}, click_time IS NULL ORDER BY click_time, {tiebreaker}"
    )
    return null_if_no_time_sql(
        f"coalesce({shifted_seconds} OVER ({window}) - {SECONDS_SQL} + 10, 0)"
    )


def with_order_key_sql(table: str, tiebreaker: str = "log_pos") -> str:
    """Build SQL that combines time and tiebreaker into a ``tick`` sort key, so a range frame can end at one row."""
    row_number = f"row_number() OVER (PARTITION BY click_time ORDER BY {tiebreaker})"
    return f"(SELECT *, epoch_us(click_time)::HUGEINT * {2**33} + {row_number} AS tick FROM {table})"


def rolling_sql(aggregate: str, keys: str, minutes: int) -> str:
    """Build SQL for an aggregate over a trailing window. The table must have a ``tick`` column."""
    lookback = minutes * 60_000_000 * 2**33 - 2**32
    return null_if_no_time_sql(
        f"{aggregate} OVER (PARTITION BY {keys} ORDER BY tick RANGE {lookback}::HUGEINT PRECEDING)"
    )


def bucket_sql(seconds: int) -> str:
    """Build SQL for the start of an epoch-aligned time bucket."""
    return f"to_timestamp(floor({SECONDS_SQL} / {seconds}) * {seconds})"


def series_sql(table: str, key: str, minutes: int) -> str:
    """Build SQL for gap-filled, normalised 20-second click counts per ``key_value`` and time bucket."""
    return f"""(
    WITH bins AS (
        SELECT {key} AS key_value, {bucket_sql(60 * minutes)} AS bucket_start,
            (({SECONDS_SQL} - epoch(bucket_start)::BIGINT) // 20)::INT AS bin_no, count(*) AS clicks
        FROM {table} WHERE click_time IS NOT NULL GROUP BY ALL),
    gaps AS (
        SELECT key_value, bucket_start, unnest(generate_series(min(bin_no), max(bin_no)))::INT, 0
        FROM bins GROUP BY key_value, bucket_start),
    filled AS (
        SELECT key_value, bucket_start, bin_no, sum(clicks)::BIGINT AS clicks
        FROM (FROM bins UNION ALL FROM gaps) GROUP BY ALL)
    SELECT *, coalesce((clicks - avg(clicks) OVER w) / nullif(max(clicks) OVER w - avg(clicks) OVER w, 0), 0)
        AS normalized
    FROM filled WINDOW w AS (PARTITION BY key_value, bucket_start))"""


def spreads_sql(table: str, key: str, minutes: int) -> str:
    """Build SQL for the spectral spread per ``key_value`` and time bucket, using a direct Fourier transform."""
    return f"""(
    WITH series AS (
        SELECT *, count(*) OVER (PARTITION BY key_value, bucket_start) AS n FROM {series_sql(table, key, minutes)}),
    waves AS (SELECT *, 2 * pi() * k * bin_no / n AS angle FROM (SELECT *, unnest(range(n)) AS k FROM series)),
    powers AS (
        SELECT key_value, bucket_start, sum(clicks)::BIGINT AS clicks,
            (sum(normalized * cos(angle)) / n) ** 2 + (sum(normalized * sin(angle)) / n) ** 2 AS power
        FROM waves GROUP BY key_value, bucket_start, n, k)
    SELECT key_value, bucket_start, clicks, trunc(round(10000 * stddev_pop(power), 6))::INT AS spread
    FROM powers GROUP BY ALL)"""


def click_spreads_sql(
    table: str, key: str, minutes: int, name: str, id_column: str = "log_pos"
) -> str:
    """Build SQL for the spectral spread of each click with a non-null timestamp."""
    return f"""(
    SELECT {id_column}, spread AS {name} FROM {table} JOIN {spreads_sql(table, key, minutes)}
    ON key_value IS NOT DISTINCT FROM {key} AND bucket_start = {bucket_sql(60 * minutes)})"""
