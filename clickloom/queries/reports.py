"""Data quality audits, traffic profiles and approximate aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from clickloom.functions.clock import local_date
from clickloom.operators import estimates, profiles
from clickloom.operators.event_log import EventLog
from clickloom.operators.timeline import Sessions
from clickloom.queries import common
from clickloom.queries.common import read_click_logs, train_clicks
from clickloom.schema import LOG_POSITION, TIME
from clickloom.sources.tables import read_table

HEAVY_HITTER_SHARE = 0.005

_DOWNLOADS_SQL = """count(is_attributed) AS labelled, count(*) FILTER (is_attributed) AS downloads,
    downloads / nullif(labelled, 0) AS download_rate"""


def log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the three logs for nulls, out-of-range codes, duplicates, late arrivals and overlapping time ranges."""
    return profiles.audit_logs(
        dict(zip(("train", "test", "supplement"), read_click_logs(spark, data_dir)))
    )


_AUDIT_SQL = """
SELECT '{0}' AS log_name, count(*) AS clicks,
    count(*) FILTER (list_count([ip, app, device, os, channel]) < 5 OR click_time IS NULL) AS incomplete,
    count(*) FILTER (least(ip, app, device, os, channel) < 0 OR ip > 4294967295
        OR greatest(app, device, os, channel) > 65535) AS out_of_range,
    count(*) - count(DISTINCT (ip, app, device, os, channel, click_time)) AS repeated,
    count(*) FILTER (click_time < latest) AS late, min(click_time) AS first_time, max(click_time) AS last_time,
    count(*) FILTER (click_time BETWEEN (SELECT min(click_time) FROM train_clicks)
        AND (SELECT max(click_time) FROM train_clicks)) AS in_train_span
FROM (SELECT *, max(click_time) OVER (ORDER BY log_pos) AS latest FROM {0}_clicks)"""

LOG_AUDIT_SQL = " UNION ALL ".join(
    _AUDIT_SQL.format(log) for log in ("train", "test", "supplement")
)


def supplement_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clicks within the session spans whose row counts differ between the test and supplement logs."""
    test_df, supplement_df = (
        read_table(spark, data_dir, name)
        for name in ("test_clicks", "supplement_clicks")
    )
    return profiles.reconcile_supplement(test_df, supplement_df)


SUPPLEMENT_RECONCILE_SQL = f"""
WITH {common.SESSION_SPANS_SQL}
SELECT ip, app, device, os, channel, click_time, count(click_id) AS test_rows, count(*) - test_rows AS supplement_rows
FROM (FROM test_clicks UNION ALL BY NAME FROM supplement_clicks) WHERE {common.IN_SPAN_SQL}
GROUP BY ip, app, device, os, channel, click_time HAVING test_rows <> supplement_rows"""


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the timeline into hourly counts of clicks, distinct IPs and downloads."""
    return profiles.traffic_by_hour(
        Sessions().timeline(*read_click_logs(spark, data_dir))
    )


HOURLY_TRAFFIC_SQL = f"""
WITH {common.TIMELINE_SQL}
SELECT role, {common.LOCAL_TIME_SQL}::DATE AS local_date, hour, count(*) AS clicks, count(DISTINCT ip) AS ips,
    {_DOWNLOADS_SQL}
FROM timeline GROUP BY role, local_date, hour"""


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each category column's codes by download rate, and show which occur only in the test log."""
    return profiles.profile_categories(
        train_clicks(spark, data_dir), read_table(spark, data_dir, "test_clicks")
    )


CATEGORY_PROFILE_SQL = f"""
WITH codes AS (
    SELECT column_name, code, count(*) - count(click_id) AS train_rows, count(click_id) AS test_rows, {_DOWNLOADS_SQL}
    FROM (FROM train_clicks UNION ALL BY NAME FROM test_clicks)
    UNPIVOT (code FOR column_name IN (ip, app, device, os, channel))
    GROUP BY column_name, code)
SELECT *, CASE WHEN labelled > 0
    THEN row_number() OVER (PARTITION BY column_name ORDER BY download_rate DESC NULLS LAST, code) END AS rate_place
FROM codes"""


def click_farm_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each IP by click volume, peak clicks per minute, most common click interval and downloads.

    Click farms show high volume, regular intervals and few or no downloads.
    """
    return profiles.profile_addresses(train_clicks(spark, data_dir))


CLICK_FARM_PROFILE_SQL = f"""
WITH volume AS (
    SELECT ip, count(*) AS clicks, count(DISTINCT app) AS apps, count(*) FILTER (is_attributed) AS downloads,
        max(in_minute) AS peak_minute
    FROM (
        SELECT *, count(click_time) OVER (PARTITION BY ip ORDER BY epoch_us(click_time) RANGE 59999999 PRECEDING)
            AS in_minute
        FROM train_clicks WHERE ip IS NOT NULL)
    GROUP BY ip),
gaps AS (
    SELECT ip, second - lag(second) OVER (PARTITION BY ip ORDER BY second) AS gap
    FROM (SELECT DISTINCT ip, {common.SECONDS_SQL} AS second FROM train_clicks)),
beats AS (
    SELECT ip, first(gap ORDER BY times DESC, gap) AS beat_seconds, max(times) / sum(times) AS beat_share
    FROM (SELECT ip, gap, count(*) AS times FROM gaps WHERE gap IS NOT NULL GROUP BY ALL) GROUP BY ip)
SELECT * FROM volume LEFT JOIN beats USING (ip)"""


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct IPs and devices per channel and day."""
    grouped_clicks = train_clicks(spark, data_dir).groupBy(
        "channel", local_date(col(TIME)).alias("local_date")
    )
    return grouped_clicks.agg(
        count("*").alias("clicks"),
        estimates.approximate_distinct("ip").alias("ips"),
        estimates.approximate_distinct(*common.DEVICE_KEYS).alias("handsets"),
    )


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-channel quantiles of the time between an IP's consecutive clicks on that channel."""
    log = EventLog(
        train_clicks(spark, data_dir).filter(col("ip").isNotNull()), LOG_POSITION
    )
    return estimates.gap_quantiles(
        log, keys=["ip", "channel"], by=["channel"], percents=[10, 50, 90]
    )


def approx_heavy_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter IPs that account for at least 0.5% of clicks, without counting every IP."""
    return estimates.heavy_hitters(
        train_clicks(spark, data_dir), "ip", HEAVY_HITTER_SHARE
    )
