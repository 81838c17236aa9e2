"""Compare every query that can be expressed in SQL with its reference SQL run in DuckDB."""

import pytest

from tests.comparison import assert_same_rows, run_duckdb_query
from vigilake.plans.catalog import all_queries
from vigilake.plans.statements import expected_sql

STATEMENTS = {
    name: sql for name, query in all_queries().items() if (sql := expected_sql(query))
}


@pytest.mark.parametrize("query", STATEMENTS)
@pytest.mark.parametrize("tables", ["realistic", "awkward"])
def test_result_matches_reference_sql(result, data_dir, query):
    expected = run_duckdb_query(data_dir, STATEMENTS[query])
    assert expected.num_rows > 0
    assert result.column_names == expected.column_names
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "query", [name for name in all_queries() if name != "lakehouse_retention_cycle"]
)
@pytest.mark.parametrize("tables", ["empty"])
def test_query_handles_empty_tables(result, data_dir, query):
    assert_same_rows(
        result,
        run_duckdb_query(data_dir, STATEMENTS[query]) if query in STATEMENTS else [],
    )
