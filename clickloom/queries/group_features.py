"""Features aggregated over a click's entire group or time bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.functions.clock import local_hour, second_of_day
from clickloom.operators.definitions import (
    GroupAggregate,
    RollingAggregate,
    SpectralSpread,
)
from clickloom.operators.event_log import EventLog
from clickloom.operators.periodicity import normalized_bins
from clickloom.operators.reducers import ENTROPY
from clickloom.queries import common
from clickloom.queries.common import (
    CALENDAR_SQL,
    DEVICE_KEYS,
    build_feature_table,
    train_clicks,
    with_calendar,
)
from clickloom.schema import LOG_POSITION, TIME


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click count features grouped by IP, alone and combined with other keys."""
    return build_feature_table(
        with_calendar(train_clicks(spark, data_dir)),
        ip_clicks=common.IP_CLICKS,
        ip_app_clicks=common.IP_APP_CLICKS,
        ip_app_os_clicks=GroupAggregate(["ip", "app", "os"]),
        ip_hour_clicks=GroupAggregate(["ip", "day", "hour"]),
    )


GROUP_COUNT_SQL = f"""
SELECT log_pos, count(*) OVER (PARTITION BY ip) AS ip_clicks, count(*) OVER (PARTITION BY ip, app) AS ip_app_clicks,
    count(*) OVER (PARTITION BY ip, app, os) AS ip_app_os_clicks,
    count(*) OVER (PARTITION BY ip, day, hour) AS ip_hour_clicks
FROM (SELECT *, {CALENDAR_SQL} FROM train_clicks)"""


def group_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven aggregates of both hour and channel over each click's (ip, app) group."""
    clicks = train_clicks(spark, data_dir).withColumn(
        "hour", local_hour(col(TIME)).cast("int")
    )
    features = {
        f"{column}_{aggregator}": GroupAggregate(["ip", "app"], aggregator, column)
        for column in ("hour", "channel")
        for aggregator in ("count", "sum", "mean", "min", "max", "std", "var")
    }
    return build_feature_table(clicks, **features)


_SEVEN_AGGREGATES_SQL = """
    count({0}) OVER w AS {0}_count, (sum({0}) OVER w)::BIGINT AS {0}_sum, avg({0}) OVER w AS {0}_mean,
    min({0}) OVER w AS {0}_min, max({0}) OVER w AS {0}_max,
    stddev_samp({0}) OVER w AS {0}_std, var_samp({0}) OVER w AS {0}_var"""

GROUP_AGGREGATE_SQL = f"""
SELECT log_pos, {_SEVEN_AGGREGATES_SQL.format("hour")}, {_SEVEN_AGGREGATES_SQL.format("channel")}
FROM (SELECT *, hour({common.LOCAL_TIME_SQL})::INT AS hour FROM train_clicks)
WINDOW w AS (PARTITION BY ip, app)"""


def group_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of channels, apps, IPs and hours over each click's groups."""
    return build_feature_table(
        with_calendar(train_clicks(spark, data_dir)),
        ip_channels=GroupAggregate("ip", "nunique", "channel"),
        handset_apps=GroupAggregate(DEVICE_KEYS, "nunique", "app"),
        app_ips=GroupAggregate("app", "nunique", "ip"),
        ip_day_hours=GroupAggregate(["ip", "day"], "nunique", "hour"),
    )


GROUP_DISTINCT_COUNT_SQL = f"""
SELECT log_pos, count(DISTINCT channel) OVER (PARTITION BY ip) AS ip_channels,
    count(DISTINCT app) OVER (PARTITION BY ip, device, os) AS handset_apps,
    count(DISTINCT ip) OVER (PARTITION BY app) AS app_ips,
    count(DISTINCT hour) OVER (PARTITION BY ip, day) AS ip_day_hours
FROM (SELECT *, {CALENDAR_SQL} FROM train_clicks)"""


def group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median second of the day over each click's groups."""
    return build_feature_table(
        train_clicks(spark, data_dir).withColumn("second", second_of_day(col(TIME))),
        ip_median=GroupAggregate("ip", "median", "second"),
        app_channel_median=GroupAggregate(["app", "channel"], "median", "second"),
    )


GROUP_MEDIAN_SQL = f"""
SELECT log_pos, median(second) OVER (PARTITION BY ip) AS ip_median,
    median(second) OVER (PARTITION BY app, channel) AS app_channel_median
FROM (SELECT *, floor(epoch({common.LOCAL_TIME_SQL}::TIME)) AS second FROM train_clicks)"""


def group_first_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last non-null app and channel for each click's IP."""
    features = {
        f"{aggregator}_{column}": GroupAggregate("ip", aggregator, column)
        for column in ("app", "channel")
        for aggregator in ("first", "last")
    }
    return build_feature_table(train_clicks(spark, data_dir), **features)


GROUP_FIRST_LAST_SQL = """
SELECT log_pos, first_value(app IGNORE NULLS) OVER w AS first_app, last_value(app IGNORE NULLS) OVER w AS last_app,
    first_value(channel IGNORE NULLS) OVER w AS first_channel, last_value(channel IGNORE NULLS) OVER w AS last_channel
FROM train_clicks
WINDOW w AS (
    PARTITION BY ip ORDER BY click_time NULLS LAST, log_pos ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""


def binned_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised series of 20-second click counts per IP and 10-minute bucket."""
    return normalized_bins(
        EventLog(train_clicks(spark, data_dir), LOG_POSITION), ["ip"], minutes=10
    )


BINNED_COUNTS_SQL = f"SELECT key_value AS ip, * EXCLUDE (key_value) FROM {common.series_sql('train_clicks', 'ip', 10)}"


def spectral_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spectral spread, a measure of periodicity, for each click's IP and channel in its time bucket."""
    return build_feature_table(
        train_clicks(spark, data_dir),
        ip_spread=SpectralSpread("ip", 10),
        channel_spread=SpectralSpread("channel", 30),
    )


SPECTRAL_SPREAD_SQL = f"""
SELECT log_pos, ip_spread, channel_spread FROM train_clicks
LEFT JOIN {common.click_spreads_sql("train_clicks", "ip", 10, "ip_spread")} USING (log_pos)
LEFT JOIN {common.click_spreads_sql("train_clicks", "channel", 30, "channel_spread")} USING (log_pos)"""


def custom_group_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute app entropy over entire groups and trailing windows with the same user-defined reducer."""
    return build_feature_table(
        train_clicks(spark, data_dir),
        group_entropy=GroupAggregate("ip", ENTROPY, "app"),
        frame_entropy=RollingAggregate(DEVICE_KEYS, 10, ENTROPY, "app"),
    )


CUSTOM_GROUP_AGGREGATE_SQL = f"""
SELECT log_pos,
    CASE WHEN count(app) OVER (PARTITION BY ip) > 0 THEN entropy(app) OVER (PARTITION BY ip) END AS group_entropy,
    CASE WHEN {common.rolling_sql("count(app)", "ip, device, os", 10)} > 0
        THEN {common.rolling_sql("entropy(app)", "ip, device, os", 10)} END AS frame_entropy
FROM {common.with_order_key_sql("train_clicks")}"""
