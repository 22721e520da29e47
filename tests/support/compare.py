"""Helpers for comparing Spark and DuckDB results as plain Python rows."""

from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from topupwatch.sources.tables import SCHEMAS, table_path
from topupwatch.sql_definitions import sql_definitions, with_log_views


def collect_sorted_rows(result):
    """Return DataFrame or Arrow table rows as sorted tuples, with naive UTC timestamps."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = (
        [_strip_timezone(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return sorted(
        zip(*columns), key=lambda row: [(value is None, value) for value in row]
    )


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(table_path(data_dir, table_name))
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(statement).to_arrow_table()


def query_rows(data_dir, query):
    """Run a SQL query against the input tables and log views and return its sorted rows."""
    return collect_sorted_rows(run_sql(data_dir, with_log_views(query)))


def assert_matches_sql(result, query_name, data_dir):
    """Assert that the columns, types and rows match the SQL definition of ``query_name``."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(data_dir, sql_definitions()[query_name])
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        if actual_row != expected_row:
            assert actual_row == tuple(
                _approx_if_float(value) for value in expected_row
            )


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-12) if isinstance(value, float) else value


def _get_column_types(table):
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]
