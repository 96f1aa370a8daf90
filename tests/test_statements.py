"""Test that each job with a SQL statement matches the result of running that statement in DuckDB."""

import pytest

from certloom.catalog import JOBS
from certloom.statements import render_statement, list_statement_names
from tests.compare import assert_same_rows, connect, get_physical_plan

JOBS_WITH_SQL = {
    job.__name__: job for job in JOBS if job.__name__ in list_statement_names()
}
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, odd_dir, as_if_huge, name):
    expected = connect(odd_dir).sql(render_statement(name)).to_arrow_table()
    assert expected.num_rows > 0
    actual_df = JOBS_WITH_SQL[name](spark, odd_dir)
    assert_same_rows(actual_df.toArrow(), expected)
    plan = get_physical_plan(actual_df)
    assert [operator for operator in SLOW_OPERATORS if operator in plan] == []
