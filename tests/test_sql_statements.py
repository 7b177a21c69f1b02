"""Check that each query with a DuckDB reference SQL statement returns the same result as that SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from moodwire.queries.catalogue import QUERIES
from tests.support import assert_same_rows, run_duckdb

STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Submit the selected queries to a thread pool, since a single query leaves most cores idle."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    futures = {}
    for test in request.session.items:
        if test.module is request.module:
            params = test.callspec.params
            case = params["name"], request.getfixturevalue(params["dataset"])
            futures[case] = pool.submit(run_query, *case)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(results, dataset, name):
    result = results[name, dataset].result()
    expected = run_duckdb(dataset, STATEMENTS[name])

    assert result.column_names == expected.column_names
    assert_same_rows(result.to_pylist(), expected.to_pylist())
