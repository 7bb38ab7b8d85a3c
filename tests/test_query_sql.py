"""Tests that each query with reference SQL returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfcast.queries import catalog
from tests.support import assert_same_table, run_sql

QUERIES = {name: query for name, query in catalog().items() if query.sql}


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    """Return a future per selected query. They run concurrently because none uses all cores."""
    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: query.run(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in (item.callspec.params["name"] for item in module_tests)
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, data_dir, name):
    expected = run_sql(QUERIES[name].sql, data_dir)
    assert expected.num_rows > 0
    assert_same_table(results[name].result(), expected)
