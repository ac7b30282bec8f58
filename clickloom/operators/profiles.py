"""Data quality checks and traffic profiling reports for the click logs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    explode,
    isnull,
    lit,
    max_by,
    nullif,
    struct,
    try_divide,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from clickloom.functions.clock import local_date
from clickloom.functions.columns import any_of
from clickloom.operators.definitions import ClickGap, RollingAggregate
from clickloom.operators.event_log import EventLog
from clickloom.operators.features import add_features
from clickloom.operators.running import (
    RunningAggregate,
    with_row_numbers,
    with_running_aggregates,
)
from clickloom.operators.slices import SLICE
from clickloom.operators.timeline import ROLE, Sessions
from clickloom.runtime import materialize, repartition_by
from clickloom.schema import (
    CLICK_COLUMNS,
    CATEGORY_COLUMNS,
    LABEL,
    MAX_VALUES,
    LOCAL_ZONE,
    LOG_POSITION,
    TIME,
)


def audit_logs(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Count each log's incomplete, out-of-range, duplicate and late rows, and rows in the ``train`` time range."""
    micros = unix_micros(TIME)
    train_df = logs["train"]
    train_start, train_end = train_df.agg(F.min(micros), F.max(micros)).first()
    tagged_dfs = (
        df.select(lit(name).alias("log_name"), LOG_POSITION, *CLICK_COLUMNS)
        for name, df in logs.items()
    )
    clicks_df = reduce(DataFrame.union, tagged_dfs)
    value_stats_df = clicks_df.groupBy("log_name").agg(
        count("*").alias("clicks"),
        count_if(any_of(map(isnull, CLICK_COLUMNS))).alias("incomplete"),
        count_if(
            any_of(~col(name).between(0, MAX_VALUES[name]) for name in CATEGORY_COLUMNS)
        ).alias("out_of_range"),
        (count("*") - count_distinct(struct(*CLICK_COLUMNS))).alias("repeated"),
    )
    running_max_df = with_running_aggregates(
        clicks_df,
        ["log_name"],
        [col(LOG_POSITION)],
        {"latest": RunningAggregate("max", micros)},
    )
    time_stats_df = running_max_df.groupBy("log_name").agg(
        count_if(micros < col("latest")).alias("late"),
        F.min(TIME).alias("first_time"),
        F.max(TIME).alias("last_time"),
        count_if(micros.between(lit(train_start), lit(train_end))).alias(
            "in_train_span"
        ),
    )
    log_names_df = train_df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(logs))).alias("log_name")
    )
    return (
        log_names_df.join(value_stats_df, "log_name", "left")
        .join(time_stats_df, "log_name", "left")
        .fillna(0)
    )


def reconcile_supplement(
    test_df: DataFrame, supplement_df: DataFrame, sessions: Sessions = Sessions()
) -> DataFrame:
    """Return the clicks within the session spans whose row counts differ between the two logs."""
    columns = [*sessions.position, *CLICK_COLUMNS]
    combined_df = test_df.select(*columns, lit(True).alias("is_test")).union(
        supplement_df.select(*columns, lit(False))
    )
    return (
        sessions.inside_spans(combined_df, test_df)
        .groupBy(*CLICK_COLUMNS)
        .agg(
            count_if("is_test").alias("test_rows"),
            count_if(~col("is_test")).alias("supplement_rows"),
        )
        .filter(col("test_rows") != col("supplement_rows"))
    )


def traffic_by_hour(timeline_df: DataFrame, time_zone: str = LOCAL_ZONE) -> DataFrame:
    """Return click, distinct IP and download counts per role, local date and hour."""
    grouped = timeline_df.groupBy(
        ROLE, local_date(col(TIME), time_zone).alias("local_date"), "hour"
    )
    return grouped.agg(
        count("*").alias("clicks"),
        count_distinct("ip").alias("ips"),
        *_download_aggregates(),
    )


def profile_categories(
    train_df: DataFrame, test_df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Return each category's train and test row counts, download rate, and rank by that rate within its column."""
    combined_df = train_df.select(*columns, LABEL, lit(True).alias("is_train")).union(
        test_df.select(*columns, lit(None).cast("boolean"), lit(False))
    )
    stats_df = materialize(
        combined_df.unpivot([LABEL, "is_train"], list(columns), "column_name", "code")
        .filter(col("code").isNotNull())
        .groupBy("column_name", "code")
        .agg(
            count_if("is_train").alias("train_rows"),
            count_if(~col("is_train")).alias("test_rows"),
            *_download_aggregates(),
        )
    )
    rate = col("download_rate")
    ranked_df = with_row_numbers(
        stats_df,
        "rate_place",
        [rate.isNull(), -rate, col("code")],
        ["column_name"],
        first=1,
    )
    return ranked_df.withColumn("rate_place", when(rate.isNotNull(), col("rate_place")))


def profile_addresses(clicks_df: DataFrame, id_col: str = LOG_POSITION) -> DataFrame:
    """Return click farm indicators per IP: volume, peak clicks per minute and most frequent click interval.

    Aggregates in two stages to bound task size: first within each slice of an IP, then by IP.
    """
    log = EventLog(clicks_df.filter(col("ip").isNotNull()), id_col)
    hash_order = [xxhash64(id_col)]
    features = {
        "last_minute": RollingAggregate("ip", 1),
        "pause": ClickGap("ip", 1, encoded=False),
    }
    slice_plan = log.slices(["ip"], hash_order)
    # Clicks in the same second have a gap of 0. Set it to null so only gaps between distinct seconds count.
    slice_stats_df = (
        repartition_by(
            slice_plan.assign(add_features(log, features), hash_order),
            ["ip", SLICE],
            slice_plan.tasks,
        )
        .groupBy("ip", SLICE, "app", nullif("pause", lit(0)).alias("gap"))
        .agg(
            count("*").alias("clicks"),
            count_if(LABEL).alias("downloads"),
            F.max("last_minute").alias("peak"),
        )
    )
    app_rank = dense_rank().over(
        Window.partitionBy("ip").orderBy(asc_nulls_last("app"))
    )
    agg_funcs = {"clicks": F.sum, "downloads": F.sum, "peak": F.max, "apps": F.max}
    gap_stats_df = (
        repartition_by(slice_stats_df, ["ip"], slice_plan.tasks)
        .withColumn("apps", when(col("app").isNotNull(), app_rank))
        .groupBy("ip", "gap")
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
    )
    gap_count = when(col("gap").isNotNull(), col("clicks"))
    return gap_stats_df.groupBy("ip").agg(
        F.sum("clicks").alias("clicks"),
        zeroifnull(F.max("apps")).cast("long").alias("apps"),
        F.sum("downloads").alias("downloads"),
        zeroifnull(F.max("peak")).alias("peak_minute"),
        max_by("gap", struct(gap_count, -col("gap"))).alias("beat_seconds"),
        (F.max(gap_count) / F.sum(gap_count)).alias("beat_share"),
    )


def _download_aggregates() -> list[Column]:
    labelled_count = count(LABEL)
    download_count = count_if(LABEL)
    rate = try_divide(download_count, labelled_count)
    return [
        labelled_count.alias("labelled"),
        download_count.alias("downloads"),
        rate.alias("download_rate"),
    ]
