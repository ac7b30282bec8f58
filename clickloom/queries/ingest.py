"""Jobs that read source files, prepare the click logs and merge them into one timeline."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_seconds

from clickloom.functions import clock
from clickloom.operators import cleaning, timeline
from clickloom.operators.running import with_row_numbers
from clickloom.operators.timeline import ROLE, SESSION_KEYS, Sessions
from clickloom.plans import ingest
from clickloom.queries import common
from clickloom.queries.common import (
    CALENDAR_SQL,
    LOCAL_TIME_SQL,
    SESSION_SPANS_SQL,
    TIMELINE_SQL,
    train_clicks,
)
from clickloom.runtime import new_workspace
from clickloom.schema import (
    BASE_FEATURES,
    CLICK_COLUMNS,
    CATEGORY_COLUMNS,
    LOG_POSITION,
    SUBMISSION_ID,
    TIME,
)
from clickloom.sources import archives
from clickloom.sources.click_csv import (
    parse_lines,
    split_text_payloads,
    get_valid_lines,
)
from clickloom.sources.tables import publish_table, publish_sorted, read_table

TIME_SLICES = {
    "until": (None, datetime(2025, 3, 29, 22, tzinfo=UTC)),
    "between": (
        datetime(2025, 3, 31, 4, tzinfo=UTC),
        datetime(2025, 3, 31, 7, tzinfo=UTC),
    ),
    "since": (datetime(2025, 4, 1, 13, tzinfo=UTC), None),
}


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV files into typed click records, dropping malformed lines."""
    return get_valid_lines(
        parse_lines(split_text_payloads(read_table(spark, data_dir, "click_files")))
    )


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed CSV lines with their rejection reason so they can be repaired."""
    return ingest.quarantine_bad_lines(
        read_table(spark, data_dir, "click_files"), new_workspace(spark, "quarantine")
    )


def zip_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ZIP archives into typed click records. Corrupt archives are recorded and produce no rows."""
    archives_df = read_table(spark, data_dir, "click_archives")
    return get_valid_lines(
        ingest.unpack_archives(archives_df, new_workspace(spark, "unpacked"))
    )


def refused_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rejected ZIP archives that must be resent, with their rejection reason."""
    return archives.get_rejected_archives(
        archives.extract_archive_chunks(read_table(spark, data_dir, "click_archives"))
    )


def ingest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the ZIP archives of all three logs into one timeline with sequential row IDs."""
    return ingest.ingest_archives(
        read_table(spark, data_dir, "click_archives"), new_workspace(spark, "store")
    ).events


def ingest_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the three click logs into one timeline with sequential row IDs."""
    return common.build_feature_store(spark, data_dir).events


INGEST_CLICKS_SQL = f"WITH {TIMELINE_SQL} SELECT * FROM timeline"


def hour_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each test click to its daily session and add the session's start and end times."""
    test_df = read_table(spark, data_dir, "test_clicks")
    sessions = Sessions()
    sessionized_df = sessions.with_span(sessions.clicks_in_sessions(test_df), test_df)
    return sessionized_df.select(SUBMISSION_ID, *SESSION_KEYS, "span_start", "span_end")


HOUR_SESSIONS_SQL = f"""
WITH {SESSION_SPANS_SQL}
SELECT click_id, local_date, session_no, span_start, span_end
FROM session_clicks JOIN spans USING (local_date, session_no)"""


def outside_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplement clicks that fall outside the test log's session spans."""
    test_df, supplement_df = (
        read_table(spark, data_dir, name)
        for name in ("test_clicks", "supplement_clicks")
    )
    return Sessions().outside_spans(supplement_df, test_df)


OUTSIDE_SESSIONS_SQL = f"""
WITH {SESSION_SPANS_SQL}
SELECT * FROM supplement_clicks WHERE click_time IS NOT NULL AND NOT {common.IN_SPAN_SQL}"""


def stitch_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union in-session test clicks with out-of-session supplement clicks to cover the full test days."""
    test_df, supplement_df = (
        read_table(spark, data_dir, name)
        for name in ("test_clicks", "supplement_clicks")
    )
    return (
        Sessions()
        .stitch(test_df, supplement_df)
        .select(ROLE, LOG_POSITION, *CLICK_COLUMNS, SUBMISSION_ID)
    )


STITCH_SESSIONS_SQL = f"""
WITH {TIMELINE_SQL}
SELECT role, log_pos, ip, app, device, os, channel, click_time, click_id FROM merged WHERE role <> 'train'"""


def time_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the training log to each named time range. Each filter is pushed down to the scan."""
    clicks = train_clicks(spark, data_dir)
    slices = (
        timeline.filter_time_range(clicks, *bounds).select(
            lit(name).alias("slice_name"), "*"
        )
        for name, bounds in TIME_SLICES.items()
    )
    return reduce(DataFrame.union, slices)


TIME_SLICE_SQL = """
SELECT 'until' AS slice_name, * FROM train_clicks WHERE click_time <= '2025-03-29 22:00:00+00'
UNION ALL
SELECT 'between', * FROM train_clicks WHERE click_time BETWEEN '2025-03-31 04:00:00+00' AND '2025-03-31 07:00:00+00'
UNION ALL
SELECT 'since', * FROM train_clicks WHERE click_time >= '2025-04-01 13:00:00+00'"""


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the local time, day, hour, time-of-day bucket and epoch seconds of each click."""
    click_time = col(TIME)
    return train_clicks(spark, data_dir).select(
        LOG_POSITION,
        clock.local_time_text(click_time).alias("local_time"),
        clock.local_day(click_time).alias("day"),
        clock.local_hour(click_time).alias("hour"),
        clock.time_of_day(click_time).alias("time_of_day"),
        unix_seconds(click_time).alias("epoch_seconds"),
    )


CALENDAR_PARTS_SQL = f"""
SELECT log_pos, strftime({LOCAL_TIME_SQL}, '%Y-%m-%d %H:%M:%S') AS local_time, {CALENDAR_SQL},
    ['night', 'morning', 'afternoon', 'evening'][hour({LOCAL_TIME_SQL}) // 6 + 1] AS time_of_day,
    {common.SECONDS_SQL} AS epoch_seconds
FROM train_clicks"""


def narrow_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training log downcast to the smallest lossless integer types, and report those types."""
    clicks = common.with_calendar(train_clicks(spark, data_dir))
    workspace = new_workspace(spark, "narrow")
    ranges = publish_table(
        cleaning.integer_ranges(clicks, BASE_FEATURES), f"{workspace}/types"
    )
    publish_table(cleaning.narrow_integers(clicks, ranges), f"{workspace}/clicks")
    return ranges


NARROW_TYPES_SQL = f"""
WITH clicks AS (SELECT ip, app, device, os, channel, {CALENDAR_SQL} FROM train_clicks),
ranges AS (
    SELECT column_name, min(code) AS min_value, max(code) AS max_value, count(*) - count(code) AS null_rows
    FROM clicks UNPIVOT INCLUDE NULLS (code FOR column_name IN (ip, app, device, os, channel, day, hour))
    GROUP BY ALL)
SELECT *, CASE
    WHEN min_value < -2147483648 OR max_value > 2147483647 THEN 'bigint'
    WHEN min_value < -32768 OR max_value > 32767 THEN 'int'
    WHEN min_value < -128 OR max_value > 127 THEN 'smallint' ELSE 'tinyint' END AS narrow_type
FROM ranges"""


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null category codes with -1 and count the filled fields in each row."""
    return cleaning.fill_missing(train_clicks(spark, data_dir), CATEGORY_COLUMNS)


FILL_MISSING_SQL = f"""
SELECT log_pos, {", ".join(f"coalesce({column}, -1) AS {column}" for column in CATEGORY_COLUMNS)}, click_time, is_attributed,
    (5 - list_count([ip, app, device, os, channel]))::INT AS filled_fields
FROM train_clicks"""


def restore_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a group feature in arrival order, for tools that align columns by row position."""
    clicks = common.build_feature_table(
        train_clicks(spark, data_dir), ip_app_clicks=common.IP_APP_CLICKS
    )
    workspace = new_workspace(spark, "export")
    numbered_df = with_row_numbers(
        publish_table(clicks, f"{workspace}/feature"), "row_no", [col(LOG_POSITION)]
    )
    return publish_sorted(
        numbered_df.select("row_no", *clicks.columns), f"{workspace}/ordered", "row_no"
    )


RESTORE_ORDER_SQL = """
SELECT row_number() OVER (ORDER BY log_pos) - 1 AS row_no, log_pos,
    count(*) OVER (PARTITION BY ip, app) AS ip_app_clicks
FROM train_clicks"""
