"""Helpers for comparing Spark results with DuckDB results or plain Python rows."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from vigilake.plans.statements import with_shared_views
from vigilake.sources import datasets


def _normalize_value(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect all rows as dicts, with timestamps as naive UTC regardless of the session or system time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    return [tuple(record.values()) for record in records(result)]


def run_duckdb_query(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against a directory of exported tables."""
    with duckdb.connect() as connection:
        for name in datasets.SCHEMAS:
            path = Path(datasets.location(data_dir, name))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def select(data_dir: str, statement: str) -> list[dict]:
    """Like `run_duckdb_query`, but make the shared views available and return the rows as dicts."""
    return records(run_duckdb_query(data_dir, with_shared_views(statement)))


def _row_sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates, within floating-point tolerance."""
    actual_rows = sorted(collect_rows(actual), key=_row_sort_key)
    expected_rows = sorted(
        (
            collect_rows(expected)
            if isinstance(expected, DataFrame | pa.Table)
            else expected
        ),
        key=_row_sort_key,
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"
