"""Time-based click features: rolling window aggregates and gaps between clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from clickloom.operators.definitions import (
    ClickGap,
    GroupAggregate,
    RollingAggregate,
    SpectralSpread,
)
from clickloom.queries import common
from clickloom.queries.common import (
    DEVICE_KEYS,
    SECONDS_SQL,
    build_feature_table,
    gap_sql,
    rolling_sql,
    null_if_no_time_sql,
    train_clicks,
)
from clickloom.runtime import new_workspace
from clickloom.schema import LABEL, LOG_POSITION
from clickloom.sources.tables import publish_table

_TICKED_SQL = common.with_order_key_sql("train_clicks")


def rolling_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling click counts per IP over the last minute, hour and day."""
    count_features = {
        f"clicks_{minutes}m": RollingAggregate("ip", minutes)
        for minutes in (1, 60, 1440)
    }
    return build_feature_table(
        train_clicks(spark, data_dir),
        **count_features,
        os_count_5m=RollingAggregate("ip", 5, "count", "os"),
    )


ROLLING_COUNT_SQL = f"""
SELECT log_pos, {rolling_sql("count(*)", "ip", 1)} AS clicks_1m, {rolling_sql("count(*)", "ip", 60)} AS clicks_60m,
    {rolling_sql("count(*)", "ip", 1440)} AS clicks_1440m, {rolling_sql("count(os)", "ip", 5)} AS os_count_5m
FROM {_TICKED_SQL}"""


def rolling_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eight rolling aggregates of ``channel`` per IP over the last hour."""
    features = {
        f"channel_{aggregator}": RollingAggregate("ip", 60, aggregator, "channel")
        for aggregator in ("sum", "mean", "min", "max", "std", "var", "first", "last")
    }
    return build_feature_table(train_clicks(spark, data_dir), **features)


ROLLING_AGGREGATE_SQL = f"""
SELECT log_pos,
    {rolling_sql("sum(channel)", "ip", 60)}::BIGINT AS channel_sum,
    {rolling_sql("avg(channel)", "ip", 60)} AS channel_mean,
    {rolling_sql("min(channel)", "ip", 60)} AS channel_min,
    {rolling_sql("max(channel)", "ip", 60)} AS channel_max,
    {rolling_sql("stddev_samp(channel)", "ip", 60)} AS channel_std,
    {rolling_sql("var_samp(channel)", "ip", 60)} AS channel_var,
    {rolling_sql("first_value(channel IGNORE NULLS)", "ip", 60)} AS channel_first,
    {rolling_sql("last_value(channel IGNORE NULLS)", "ip", 60)} AS channel_last
FROM {_TICKED_SQL}"""


def rolling_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact rolling distinct counts of apps per IP and IPs per channel."""
    return build_feature_table(
        train_clicks(spark, data_dir),
        ip_apps_60m=RollingAggregate("ip", 60, "nunique", "app"),
        channel_ips_10m=RollingAggregate("channel", 10, "nunique", "ip"),
    )


ROLLING_DISTINCT_COUNT_SQL = f"""
SELECT log_pos, {rolling_sql("count(DISTINCT app)", "ip", 60)} AS ip_apps_60m,
    {rolling_sql("count(DISTINCT ip)", "channel", 10)} AS channel_ips_10m
FROM {_TICKED_SQL}"""


def rolling_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact rolling median app code per (ip, device, os) over the last 30 minutes."""
    return build_feature_table(
        train_clicks(spark, data_dir),
        app_median=RollingAggregate(DEVICE_KEYS, 30, "median", "app"),
    )


ROLLING_MEDIAN_SQL = f"""
SELECT log_pos, {rolling_sql("median(app)", "ip, device, os", 30)} AS app_median FROM {_TICKED_SQL}"""


def next_click_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the encoded time until the next or second-next click with the same keys."""
    return build_feature_table(
        train_clicks(spark, data_dir),
        ip_gap=ClickGap("ip"),
        handset_app_gap=ClickGap([*DEVICE_KEYS, "app"]),
        ip_app_second_gap=ClickGap(["ip", "app"], shift=-2),
    )


NEXT_CLICK_GAP_SQL = f"""
SELECT log_pos, {gap_sql("ip")} AS ip_gap, {gap_sql("ip, app, device, os")} AS handset_app_gap,
    {gap_sql("ip, app", -2)} AS ip_app_second_gap
FROM train_clicks"""


def previous_click_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time since the previous or second-previous click with the same keys."""
    return build_feature_table(
        train_clicks(spark, data_dir),
        ip_gap=ClickGap("ip", shift=1),
        ip_channel_second_gap=ClickGap(["ip", "channel"], shift=2),
        ip_elapsed=ClickGap("ip", shift=1, encoded=False),
    )


PREVIOUS_CLICK_GAP_SQL = f"""
SELECT log_pos, {gap_sql("ip", 1)} AS ip_gap, {gap_sql("ip, channel", 2)} AS ip_channel_second_gap,
    {SECONDS_SQL} - lag({SECONDS_SQL}) OVER (PARTITION BY ip ORDER BY click_time, log_pos) AS ip_elapsed
FROM train_clicks"""


def moving_download_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the download rate per app over the six hours strictly before each click, to avoid label leakage."""
    history_df = build_feature_table(
        train_clicks(spark, data_dir),
        labelled_before=RollingAggregate(
            "app", 360, "count", LABEL, strictly_earlier=True
        ),
        downloads_before=RollingAggregate(
            "app", 360, "sum", LABEL, strictly_earlier=True
        ),
        download_rate=RollingAggregate(
            "app", 360, "mean", LABEL, strictly_earlier=True
        ),
    )
    download_count = when(col("labelled_before") == 0, 0).otherwise(
        col("downloads_before")
    )
    return history_df.withColumn("downloads_before", download_count)


MOVING_DOWNLOAD_RATE_SQL = f"""
SELECT log_pos, {null_if_no_time_sql("count(is_attributed) OVER w")} AS labelled_before,
    {null_if_no_time_sql("count(nullif(is_attributed, false)) OVER w")} AS downloads_before,
    downloads_before / nullif(labelled_before, 0) AS download_rate
FROM train_clicks
WINDOW w AS (PARTITION BY app ORDER BY epoch_us(click_time) RANGE BETWEEN 21599999999 PRECEDING AND 1 PRECEDING)"""


def moving_app_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each app's one-hour rolling share of a channel's clicks, which spikes when one app floods the channel."""
    counts_df = build_feature_table(
        train_clicks(spark, data_dir),
        channel_clicks=RollingAggregate("channel", 60),
        app_clicks=RollingAggregate(["channel", "app"], 60),
    )
    return counts_df.withColumn("app_share", col("app_clicks") / col("channel_clicks"))


MOVING_APP_SHARE_SQL = f"""
SELECT log_pos, {rolling_sql("count(*)", "channel", 60)} AS channel_clicks,
    {rolling_sql("count(*)", "channel, app", 60)} AS app_clicks, app_clicks / channel_clicks AS app_share
FROM {_TICKED_SQL}"""


def click_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a wide table of group, rolling, gap and periodicity features for every click."""
    features = {
        "ip_clicks": common.IP_CLICKS,
        "app_channel_clicks": common.APP_CHANNEL_CLICKS,
        "ip_apps": GroupAggregate("ip", "nunique", "app"),
        "recent_clicks": RollingAggregate("ip", 60),
        "next_gap": ClickGap([*DEVICE_KEYS, "app"]),
        "previous_gap": ClickGap(["ip", "channel"], shift=1),
        "ip_spread": SpectralSpread("ip"),
    }
    features_df = common.with_calendar(
        common.with_features(train_clicks(spark, data_dir), **features)
    )
    return publish_table(
        features_df.select(LOG_POSITION, LABEL, "hour", *features),
        new_workspace(spark, "features"),
    )


CLICK_FEATURE_MATRIX_SQL = f"""
SELECT log_pos, is_attributed, hour({common.LOCAL_TIME_SQL})::TINYINT AS hour,
    count(*) OVER (PARTITION BY ip) AS ip_clicks, count(*) OVER (PARTITION BY app, channel) AS app_channel_clicks,
    count(DISTINCT app) OVER (PARTITION BY ip) AS ip_apps, {rolling_sql("count(*)", "ip", 60)} AS recent_clicks,
    {gap_sql("ip, app, device, os")} AS next_gap, {gap_sql("ip, channel", 1)} AS previous_gap, ip_spread
FROM {_TICKED_SQL} LEFT JOIN {common.click_spreads_sql("train_clicks", "ip", 10, "ip_spread")} USING (log_pos)"""
