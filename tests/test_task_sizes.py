"""Tests that large tables get more tasks rather than larger ones, even with few configured shuffle partitions."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from clickloom import ClickGap, EventLog, GroupAggregate, RollingAggregate, add_features
from clickloom.operators.profiles import profile_addresses
from clickloom.operators.reducers import ENTROPY
from clickloom.operators.slices import SLICE_ROWS_SETTING
from clickloom.runtime import TASK_ROWS_SETTING
from tests.support import collect_rows, session_settings

ROWS = 6_000
SMALL_TASKS = {TASK_ROWS_SETTING: "500", "spark.sql.shuffle.partitions": "2"}


@pytest.fixture(params=[False, True], ids=["even", "skewed"])
def log(request, spark):
    df = spark.range(0, ROWS, 1, 2).selectExpr(
        "id",
        f"if({request.param} AND id % 3 = 0, -1, nullif(id % 500, 7)) AS ip",
        "int(id % 7) AS app",
        "id % 11 / 4D AS pace",
        "timestamp_seconds(id) AS click_time",
    )
    with session_settings(spark, {SLICE_ROWS_SETTING: "250"} if request.param else {}):
        yield EventLog(df, "id")


def assert_same_rows_from_small_tasks(log, *features):
    expected = collect_rows(add_features(log, features), "id")
    with session_settings(log.rows.sparkSession, SMALL_TASKS):
        actual = collect_rows(
            add_features(log, features).withColumn("task", spark_partition_id())
        )
    partition_ids = [row[-1] for row in actual]
    assert sorted(row[:-1] for row in actual) == expected
    assert max(map(partition_ids.count, set(partition_ids))) < ROWS / 4


def test_group_counts_run_in_small_tasks(log):
    assert_same_rows_from_small_tasks(
        log, GroupAggregate("ip"), GroupAggregate(["ip", "app"])
    )


def test_click_gaps_run_in_small_tasks(log):
    assert_same_rows_from_small_tasks(log, ClickGap("ip"), ClickGap(["ip", "app"]))


def test_rolling_counts_run_in_small_tasks(log):
    assert_same_rows_from_small_tasks(log, RollingAggregate("ip", 5))


def test_rolling_reducers_run_in_small_tasks(log):
    assert_same_rows_from_small_tasks(log, RollingAggregate("ip", 5, ENTROPY, "app"))


def test_rolling_medians_run_in_small_tasks(log):
    assert_same_rows_from_small_tasks(log, RollingAggregate("ip", 5, "median", "app"))


def test_group_and_gap_features_share_small_tasks(log):
    assert_same_rows_from_small_tasks(
        log, GroupAggregate("ip", "nunique", "app"), ClickGap("ip")
    )


def test_rolling_and_gap_features_share_small_tasks(log):
    assert_same_rows_from_small_tasks(
        log, RollingAggregate("ip", 1), ClickGap("ip", 1, encoded=False)
    )


def test_rolling_means_of_doubles_run_in_small_tasks(log):
    assert_same_rows_from_small_tasks(log, RollingAggregate("ip", 60, "mean", "pace"))


def test_ip_profiling_runs_in_small_tasks(spark, log):
    clicks_df = log.rows.withColumn("is_attributed", col("id") % 9 == 0)
    expected = collect_rows(profile_addresses(clicks_df, "id"), "ip")
    with session_settings(spark, SMALL_TASKS):
        actual = collect_rows(
            profile_addresses(clicks_df, "id").withColumn("task", spark_partition_id())
        )
    partition_ids = [row[-1] for row in actual]
    assert sorted(row[:-1] for row in actual) == expected
    assert max(map(partition_ids.count, set(partition_ids))) < len(actual) / 4
