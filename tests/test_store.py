"""Tests for feature configuration, the feature store and incremental updates."""

import pytest

from clickloom import ClickGap, EventLog, GroupAggregate, add_features
from clickloom.plans.upsert import LiveFeatureTable
from clickloom.queries.ingest import INGEST_CLICKS_SQL
from clickloom.sources.tables import read_table
from tests.support import at, collect_rows


def test_upserts_match_full_recompute_and_are_idempotent(spark, tmp_path):
    def make_clicks(*rows):
        return spark.createDataFrame(
            list(rows), "log_pos long, ip long, click_time timestamp"
        )

    features = {"size": GroupAggregate("ip"), "wait": ClickGap("ip")}
    first_df = make_clicks(
        (0, 1, at(0)), (1, 1, at(50)), (2, 2, at(0)), (3, None, None)
    )
    second_df = make_clicks((1, 1, at(50)), (4, 1, at(20)), (5, None, at(1)))
    table = LiveFeatureTable(spark, str(tmp_path), ["log_pos"], features)
    for batch_df in (first_df, second_df, second_df):
        table.upsert(batch_df)

    expected_df = add_features(
        EventLog(first_df.union(second_df).distinct(), "log_pos"), features
    )
    actual = collect_rows(table.read(), "log_pos")
    assert [row[:-1] for row in actual] == collect_rows(expected_df, "log_pos")
    assert [row[-1] for row in actual] == [
        "updated",
        "updated",
        "unchanged",
        "updated",
        "inserted",
        "inserted",
    ]
    assert table.table.batches() == [0, 1]
