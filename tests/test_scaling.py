"""Scalability tests: skew handling, broadcast limits, predicate pushdown and shared checkpoint directories."""

import contextlib
import io
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, spark_partition_id

from clickloom import (
    ClickGap,
    EventLog,
    GroupAggregate,
    RollingAggregate,
    add_features,
    runtime,
)
from clickloom.operators.joins import BROADCAST_BYTES_SETTING
from clickloom.operators.running import with_row_numbers
from clickloom.operators.slices import SLICE, SLICE_ROWS_SETTING, plan_slices
from clickloom.queries import group_features, ingest, time_features
from clickloom.sources import click_csv, files
from tests.support import large_table_settings, collect_rows, session_settings

ROWS = 30_000


def explain_plan(df, mode="simple"):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def shuffled_columns(df):
    """Return the columns of each shuffle in the plan."""
    return re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", explain_plan(df, "formatted")
    )


@pytest.fixture(scope="module")
def skewed_log(spark):
    """Return an event log in which a third of the rows share the same IP and timestamp."""
    df = spark.range(ROWS).selectExpr(
        "id AS log_pos",
        "if(id % 3 = 0, -1, id % 5000) AS ip",
        "int(id % 7) AS app",
        "timestamp_seconds(if(id % 3 = 0, 0, id)) AS click_time",
    )
    return EventLog(df, "log_pos")


def test_slices_are_balanced_with_duplicate_timestamps(spark, skewed_log):
    with session_settings(spark, {SLICE_ROWS_SETTING: "500"}):
        slices = plan_slices(skewed_log.rows, ["ip"], skewed_log.order)
    sizes_df = (
        slices.assign(skewed_log.rows, skewed_log.order).groupBy("ip", SLICE).count()
    )
    assert len(slices.hot_fingerprints) == 1
    assert sizes_df.agg(F.max("count")).first()[0] < 1_000


@pytest.mark.parametrize(
    "feature",
    [GroupAggregate("ip"), RollingAggregate("ip", 5), ClickGap("ip")],
    ids=repr,
)
def test_hot_key_is_split_across_partitions(spark, skewed_log, feature):
    settings = {
        **large_table_settings(200),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with session_settings(spark, settings):
        result_df = add_features(skewed_log, {"value": feature})
        partition_stats = (
            result_df.groupBy(spark_partition_id())
            .agg(count("value").alias("rows"), F.max("value"))
            .collect()
        )
    assert sum(stats.rows for stats in partition_stats) == ROWS
    assert max(stats.rows for stats in partition_stats) < ROWS / 10


def test_rolling_median_is_exact_with_multiple_chunks_per_task(spark):
    df = spark.range(250_000).selectExpr(
        "id",
        "0 AS ip",
        "pmod(hash(id), 1000) AS app",
        "timestamp_millis(id * 50) AS click_time",
    )
    with session_settings(
        spark, {SLICE_ROWS_SETTING: "1000", "spark.sql.shuffle.partitions": "1"}
    ):
        result_df = add_features(
            EventLog(df, "id"), {"middle": RollingAggregate("ip", 1, "median", "app")}
        )
        result_pdf = (
            result_df.select("id", "app", "middle")
            .toArrow()
            .to_pandas()
            .sort_values("id")
        )
    assert result_pdf.middle.equals(
        result_pdf.app.rolling(1_200, min_periods=1).median()
    )


def test_aggregate_is_broadcast_only_within_size_limit(spark, skewed_log):
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "10000"}):
        assert "BroadcastHashJoin" in explain_plan(
            add_features(skewed_log, [GroupAggregate("app")])
        )
        assert "Broadcast" not in explain_plan(
            add_features(skewed_log, [GroupAggregate("ip")])
        )


def test_row_numbering_avoids_single_partition(spark, skewed_log):
    with session_settings(
        spark, {SLICE_ROWS_SETTING: "500", "spark.sql.adaptive.enabled": "false"}
    ):
        numbered_df = with_row_numbers(skewed_log.rows, "number", [col("log_pos")])
        match_count = count_if(col("number") == col("log_pos")).alias("right")
        partition_counts = [
            row.right
            for row in numbered_df.groupBy(spark_partition_id())
            .agg(match_count)
            .collect()
        ]
    assert sum(partition_counts) == ROWS
    assert max(partition_counts) < ROWS / 3


@pytest.mark.parametrize(
    "job", [time_features.rolling_count, time_features.next_click_gap]
)
def test_per_ip_features_use_one_shuffle_and_no_python_udfs(spark, small_data, job):
    plan = explain_plan(job(spark, small_data))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "Arrow" not in plan
    assert "is_attributed" not in plan


def test_group_counts_with_common_key_shuffle_log_once(spark, small_data):
    with session_settings(spark, large_table_settings(slice_rows=60)):
        shuffles = shuffled_columns(group_features.group_count(spark, small_data))
    assert len(shuffles) > 1 and sum("log_pos" in columns for columns in shuffles) == 1


def test_ips_below_skew_threshold_are_shuffled_once_for_all_features(skewed_log):
    features = [
        GroupAggregate("ip", "nunique", "app"),
        RollingAggregate("ip", 5),
        ClickGap(["ip", "app"]),
    ]
    assert (
        explain_plan(
            add_features(skewed_log, [*features, GroupAggregate(["app", "ip"])])
        ).count("Exchange")
        == 1
    )


@pytest.mark.parametrize(
    "fine", [GroupAggregate(["ip", "app"]), ClickGap(["ip", "app"])], ids=repr
)
def test_features_that_share_a_shuffle_still_split_the_hot_key(spark, skewed_log, fine):
    settings = {
        **large_table_settings(200),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with session_settings(spark, settings):
        result_df = add_features(
            skewed_log, {"coarse": GroupAggregate("ip"), "fine": fine}
        )
        partition_stats = (
            result_df.groupBy(spark_partition_id())
            .agg(count("fine"), F.max("coarse"))
            .collect()
        )
    assert (
        max(row[1] for row in partition_stats) < ROWS / 10
        and max(row[2] for row in partition_stats) == ROWS / 3
    )


def test_only_duplicate_and_oversized_payloads_are_shuffled(spark, monkeypatch):
    monkeypatch.setattr(click_csv, "OVERSIZED_BYTES", 100)
    payloads = [
        (1, "ip\n1"),
        (2, "ip\n2"),
        (2, "ip\n2"),
        (3, "ip" + "\n3" * 6_000),
        (4, "ip\n4"),
    ]
    df = spark.createDataFrame(payloads, "file_id long, payload string").withColumn(
        "log_name", lit("train")
    )
    chunks_df = click_csv.split_text_payloads(df).select("file_id", "first_line_no")
    assert sorted(collect_rows(chunks_df)) == [
        (1, 2),
        (2, 2),
        (3, 2),
        (3, 5_002),
        (4, 2),
    ]

    captured_dfs = []
    click_csv.chunk_payloads(
        df, lambda input_df: captured_dfs.append(input_df) or chunks_df
    )
    assert collect_rows(captured_dfs[0].select("file_id"), "file_id") == [(1,), (4,)]
    assert not any(
        "payload" in columns or "row#" in columns
        for columns in shuffled_columns(captured_dfs[0])
    )


def test_time_filter_is_pushed_down_to_scan(spark, small_data):
    plan = explain_plan(ingest.time_slice(spark, small_data))
    assert "GreaterThanOrEqual(click_time" in plan and "Exchange" not in plan


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(runtime.CHECKPOINT_SETTING)
    assert all(
        checkpoint_dir in path
        for path in runtime.materialize(spark.range(3)).inputFiles()
    )


def test_scratch_context_deletes_only_its_own_temp_files(spark):
    existing_df = runtime.materialize(spark.range(1))
    with runtime.passing_scratch(spark) as retain:
        [temp_df] = runtime.run_concurrently(
            spark, runtime.materialize, [spark.range(2)]
        )
        retained_df = retain(temp_df)
        temp_files = temp_df.inputFiles()
    assert (existing_df.count(), retained_df.count()) == (1, 2)
    assert temp_files and not any(files.exists(spark, path) for path in temp_files)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
