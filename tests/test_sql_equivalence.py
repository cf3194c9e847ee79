"""Check each named query that has a SQL equivalent against DuckDB's result for that SQL."""

import sys

import pytest

from tests.support import LARGE_INPUT_CONF, assert_matches_sql, get_physical_plan
from venuelens.cli import get_named_queries
from venuelens.session import settings

CASES = [
    pytest.param(query, sql, id=name)
    for name, query in get_named_queries().items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
]


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_matches_sql_on_generated_tables(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_matches_sql_on_edge_cases_with_large_input_plans(spark, odd_dir, query, sql):
    with settings(spark, LARGE_INPUT_CONF):
        result_df = query(spark, odd_dir)
        assert_matches_sql(result_df, odd_dir, sql)
        for forbidden_operator in (
            "CartesianProduct",
            "NestedLoopJoin",
            "BatchEvalPython",
        ):
            assert forbidden_operator not in get_physical_plan(result_df)
