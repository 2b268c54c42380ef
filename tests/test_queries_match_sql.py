"""Check that each query with a DuckDB equivalent returns the same columns, types and rows in both engines.

Query planning dominates runtime on these small tables, so comparisons run concurrently, each in its own session.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_tables import LARGE_TABLE_CONF
from tests.compare import assert_matches_sql
from ticketmill.duckdb_sql import duckdb_sql
from ticketmill.registry import named_queries
from ticketmill.session import settings_applied

QUERIES_WITH_SQL = [query for query in named_queries().values() if duckdb_sql(query)]


@pytest.fixture(scope="module")
def comparisons(request, spark, small_tables, awkward_tables):
    """Submit a comparison for each selected test and yield the futures, keyed by test name."""
    cases = {
        "ordinary": (small_tables, {}),
        "awkward": (awkward_tables, LARGE_TABLE_CONF),
    }

    def run_comparison(query, tables):
        session, (data_dir, settings) = spark.newSession(), cases[tables]
        with settings_applied(session, settings):
            assert_matches_sql(query(session, data_dir), duckdb_sql(query), data_dir)

    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    pool = ThreadPoolExecutor(6)
    yield {
        test.name: pool.submit(run_comparison, **test.callspec.params)
        for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["ordinary", "awkward"])
def test_query_matches_duckdb_sql(request, comparisons, query, tables):
    comparisons[request.node.name].result()
