"""Tests for merging click logs, extracting date parts and cleaning columns."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, lit

from clickloom.functions import clock
from clickloom.operators.cleaning import fill_missing, integer_ranges, narrow_integers
from clickloom.operators.timeline import Sessions, filter_time_range
from clickloom.queries import ingest
from clickloom.queries.common import train_clicks
from tests.support import CLICK_SCHEMA, at, collect_rows


def log(spark, *timestamps):
    clicks_df = spark.createDataFrame(
        [(i, 1, 2, 3, 4, 5, ts) for i, ts in enumerate(timestamps)], CLICK_SCHEMA
    )
    return clicks_df.withColumns(
        {"click_id": col("log_pos") + 100, "is_attributed": lit(True)}
    )


def test_supplement_rows_are_added_outside_observed_time_range(spark):
    test_df = log(spark, at(5, hours=12), at(hours=14), at(1800, hours=15), None)
    supplement_df = log(
        spark,
        at(4, hours=12),
        at(5, hours=12),
        at(hours=13),
        at(1, hours=14),
        at(hours=37),
        None,
    )
    merged_df = (
        Sessions()
        .stitch(test_df, supplement_df)
        .select("click_time", "role", "click_id", "is_attributed")
    )
    assert collect_rows(merged_df, "click_time") == [
        (at(4, hours=12), "context", None, None),
        (at(5, hours=12), "test", 100, None),
        (at(hours=14), "test", 101, None),
        (at(1, hours=14), "context", None, None),
        (at(hours=37), "context", None, None),
    ]


def test_empty_test_log_keeps_all_timestamped_supplement_rows(spark):
    assert (
        Sessions().outside_spans(log(spark, at(hours=13), None), log(spark)).count()
        == 1
    )


def test_time_zone_and_session_hours_are_configurable(spark):
    sessionized_df = Sessions("UTC", [(0, 15), (16, 23)]).clicks_in_sessions(
        log(spark, at(-1), at(0), None)
    )
    assert collect_rows(sessionized_df.select("log_pos", "session_no"), "log_pos") == [
        (0, 1),
        (1, 2),
    ]


def test_filter_time_range_includes_both_bounds(spark):
    clicks_df = log(spark, at(0.999999), at(1), at(2), at(2.000001), None)
    assert [
        filter_time_range(clicks_df, *bounds).count()
        for bounds in ((at(1), at(2)), (at(2),), (None, at(1)))
    ] == [2, 2, 2]
    with pytest.raises(ValueError, match="time zone"):
        filter_time_range(clicks_df, datetime(2025, 1, 1))


def test_date_parts_ignore_spark_session_time_zone(spark):
    # The second local time does not exist in the Spark session time zone, where DST starts at that hour.
    clicks_df = log(
        spark,
        datetime.fromtimestamp(-0.5, UTC),
        datetime(2025, 3, 8, 18, 30, tzinfo=UTC),
        None,
    )
    extractors = (
        clock.local_time_text,
        clock.local_day,
        clock.local_hour,
        clock.time_of_day,
    )
    result_df = clicks_df.orderBy("log_pos").select(
        *(fn(col("click_time")).alias(fn.__name__) for fn in extractors)
    )
    assert collect_rows(result_df) == [
        ("1970-01-01 07:59:59", 1, 7, "morning"),
        ("2025-03-09 02:30:00", 9, 2, "night"),
        (None, None, None, None),
    ]


def test_integer_downcasting_is_lossless(spark):
    rows = [(-128, 128, 65_535, 2**31, None), (127, None, 0, 0, None)]
    df = spark.createDataFrame(rows, "a long, b long, c long, d long, e long")
    downcast_df = narrow_integers(df, integer_ranges(df, df.columns))
    assert [dtype for _, dtype in downcast_df.dtypes] == [
        "tinyint",
        "smallint",
        "int",
        "bigint",
        "tinyint",
    ]
    assert collect_rows(downcast_df, "a") == rows


def test_fill_missing_only_fills_specified_columns(spark):
    df = spark.createDataFrame([(None, 0, None)], "a long, b int, c int")
    assert collect_rows(fill_missing(df, ["a", "b"])) == [(-1, 0, None, 1)]


def test_downcast_log_is_stored_losslessly_with_reported_types(
    spark, small_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(ingest, "new_workspace", lambda *_: str(tmp_path))
    reported_types = {
        row[0]: row[-1] for row in ingest.narrow_types(spark, small_data).collect()
    }
    stored_df = spark.read.parquet(str(tmp_path / "clicks"))
    source_df = train_clicks(spark, small_data)
    assert reported_types.items() <= dict(stored_df.dtypes).items()
    assert collect_rows(
        stored_df.select(*source_df.columns), "log_pos"
    ) == collect_rows(source_df, "log_pos")
