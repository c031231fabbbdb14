"""Test that every job with a SQL equivalent matches that query's result in DuckDB."""

import pytest

from tests.support import run_concurrently, assert_same_rows, data_dir, run_sql
from wardlens.plans import sql
from wardlens.plans.registry import JOBS

ALL_PAIRS_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def compare_selected_jobs(request, spark, input_dir):
    """Concurrently compare jobs with DuckDB for the selected tests using the requesting fixture."""

    def compare(name):
        result_df = JOBS[name](spark, input_dir)
        assert_same_rows(result_df.toArrow(), run_sql(sql.build_query(name), input_dir))
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert not any(join in plan for join in ALL_PAIRS_JOINS)

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    return run_concurrently(compare, [test.callspec.params["name"] for test in tests])


@pytest.fixture(scope="module")
def on_supplied_tables(request, spark):
    return compare_selected_jobs(request, spark, data_dir("sf0.01"))


@pytest.mark.parametrize("name", sql.names())
def test_job_matches_sql_on_supplied_tables(on_supplied_tables, name):
    on_supplied_tables[name].result()
