"""Helpers for comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from clickloom.operators.joins import BROADCAST_BYTES_SETTING
from clickloom.operators.slices import SLICE_ROWS_SETTING

CLICK_SCHEMA = "log_pos long, ip long, app int, device int, os int, channel int, click_time timestamp"

# Reduce compilation and small-file overhead, which dominate the runtime on tiny tables.
TEST_SESSION_CONFIG = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}

# Midnight in Asia/Shanghai, on 7 November.
MIDNIGHT = datetime(2017, 11, 6, 16, tzinfo=UTC)


def at(seconds: float | None = 0, hours: int = 0) -> datetime | None:
    """Return the timestamp at the given offset from local midnight, or None if ``seconds`` is None."""
    return (
        None if seconds is None else MIDNIGHT + timedelta(seconds=seconds, hours=hours)
    )


def large_table_settings(slice_rows: int) -> dict[str, str]:
    """Return settings that force small tables through the large-table code paths."""
    return {SLICE_ROWS_SETTING: str(slice_rows), BROADCAST_BYTES_SETTING: "0"}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings and restore them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def collect_rows(df: DataFrame, *order_by: str) -> list[tuple]:
    """Return the rows as plain tuples, with timestamps in UTC."""
    table = (df.orderBy(*order_by) if order_by else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats within a tolerance."""
    assert [(f.name, str(f.type)) for f in actual.schema] == [
        (f.name, str(f.type)) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=field.name,
            )
        else:
            assert actual_col.equals(expected_col), (
                field.name,
                next(
                    pair for pair in zip(actual_col, expected_col) if pair[0] != pair[1]
                ),
            )


def assert_same_values(
    actual: Mapping, expected: Mapping, context: object = "", abs_tol: float = 1e-9
) -> None:
    """Assert that values match by key: nulls and integers exactly, floats within a tolerance."""
    assert actual.keys() == expected.keys(), context
    for key, value in actual.items():
        if isinstance(value, float) and expected[key] is not None:
            assert math.isclose(value, expected[key], rel_tol=1e-9, abs_tol=abs_tol), (
                context,
                key,
                value,
                expected[key],
            )
        else:
            assert value == expected[key], (context, key, value, expected[key])


def rank_auc(scores: pd.Series, labels: pd.Series) -> float:
    """Return the AUC by the rank-sum formula."""
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, test: Callable, compute: Callable
) -> Iterator[Callable]:
    """Run ``compute(name)`` concurrently for a test's selected cases, as small jobs mostly wait. Yield a result getter."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test
    ]
    pool = ThreadPoolExecutor(4)
    try:
        futures = {name: pool.submit(compute, name) for name in names}
        yield lambda name: futures[name].result()
    finally:
        pool.shutdown(cancel_futures=True)
