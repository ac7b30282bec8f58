"""Check that every job with a reference SQL query matches that query's result in DuckDB."""

import inspect
from functools import partial

import pytest

from clickloom.cli import get_builtin_jobs
from tests.support import (
    assert_same_table,
    large_table_settings,
    run_sql,
    session_settings,
    side_by_side,
)

JOBS = get_builtin_jobs()
SQL = {
    name: getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None)
    for name, job in JOBS.items()
}
WITH_SQL = [name for name, sql in SQL.items() if sql]

# Jobs that combine the hot-key operators in ways that the operator tests do not cover.
SKEW_SENSITIVE_JOBS = [
    "category_profile",
    "click_farm_profile",
    "click_feature_matrix",
    "group_count",
    "ingest_clicks",
    "log_audit",
    "restore_order",
    "supplement_reconcile",
]


class TestAsSmallTablesRun:
    @pytest.fixture(scope="class")
    @classmethod
    def result_of(cls, request, spark, small_data):
        with side_by_side(
            request, cls.test_job_matches_its_sql, partial(run_job, spark, small_data)
        ) as get_result:
            yield get_result

    @pytest.mark.parametrize("name", WITH_SQL)
    def test_job_matches_its_sql(self, result_of, small_data, name):
        assert_same_table(result_of(name), run_sql(SQL[name], small_data))


class TestAsHugeTablesRun:
    @pytest.fixture(scope="class")
    @classmethod
    def result_of(cls, request, spark, small_data):
        with (
            session_settings(spark, large_table_settings(slice_rows=60)),
            side_by_side(
                request,
                cls.test_slicing_changes_no_result,
                partial(run_job, spark, small_data),
            ) as get_result,
        ):
            yield get_result

    @pytest.mark.parametrize("name", SKEW_SENSITIVE_JOBS)
    def test_slicing_changes_no_result(self, result_of, small_data, name):
        assert_same_table(result_of(name), run_sql(SQL[name], small_data))


def run_job(spark, data_dir, name):
    return JOBS[name](spark, data_dir).toArrow()
