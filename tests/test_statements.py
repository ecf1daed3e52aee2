"""Tests that each query with a DuckDB reference statement returns the same result as the SQL."""

import pytest

from mirrorhouse.plans.exports import queries as exports
from mirrorhouse.plans.learning import queries as learning
from mirrorhouse.plans.reports import queries as reports
from mirrorhouse.statements import read_statement, list_statement_names
from mirrorhouse.streaming import queries as streaming
from tests.support.compare import assert_rows_equal, run_sql


@pytest.mark.parametrize("name", list_statement_names())
def test_query_matches_duckdb_statement(spark, data_dir, name):
    [module] = [m for m in (exports, learning, reports, streaming) if hasattr(m, name)]
    result_df = getattr(module, name)(spark, data_dir)
    expected = run_sql(data_dir, read_statement(name))
    assert result_df.columns == [column[0] for column in expected.description]
    assert_rows_equal(result_df, expected.fetchall())
