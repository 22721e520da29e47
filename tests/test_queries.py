"""Compare every query expressible in plain SQL against its reference SQL, run in DuckDB."""

from functools import partial

import pytest

from tests.support.compare import assert_matches_sql, run_sql
from tests.support.parallel import get_selected_cases, started
from topupwatch.catalog import discover_queries
from topupwatch.sql_definitions import sql_definitions

QUERIES = discover_queries()
SQL_DEFINITIONS = sql_definitions()


@pytest.fixture(scope="module")
def results(request, spark):
    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    tests = (test_query_matches_its_sql, test_query_without_sql_accepts_empty_tables)
    tasks = {}
    for case in (case for test in tests for case in get_selected_cases(request, test)):
        name, data_fixture = case["name"], case.get("data", "empty_dir")
        tasks[name, data_fixture] = partial(
            run_query, name, request.getfixturevalue(data_fixture)
        )
    with started(tasks) as futures:
        yield futures


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", sorted(SQL_DEFINITIONS))
def test_query_matches_its_sql(request, results, name, data):
    assert_matches_sql(
        results[name, data].result(), name, request.getfixturevalue(data)
    )


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL_DEFINITIONS.keys()))
def test_query_without_sql_accepts_empty_tables(results, name):
    assert results[name, "empty_dir"].result().num_rows == 0


@pytest.mark.parametrize("name", sorted(SQL_DEFINITIONS))
def test_reference_sql_returns_rows_for_edge_case_tables(awkward_dir, name):
    assert run_sql(awkward_dir, SQL_DEFINITIONS[name]).num_rows > 0
