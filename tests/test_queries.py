"""Compare each named query with its DuckDB SQL on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyroll.queries import get_query_catalog
from tallyroll.queries.duckdb_sql import has_duckdb_sql
from tests.compare import assert_matches_sql

QUERIES = get_query_catalog()
DUCKDB_QUERY_NAMES = [name for name in QUERIES if has_duckdb_sql(name)]
CASES = [
    *(
        (data_fixture, name)
        for data_fixture in ("data_dir", "odd_data_dir")
        for name in DUCKDB_QUERY_NAMES
    ),
    *(("empty_data_dir", name) for name in QUERIES),
]


def run_and_compare(spark, folder, name):
    result_df = QUERIES[name](spark, folder)
    if has_duckdb_sql(name):
        assert_matches_sql(result_df, folder, name)
    else:
        result_df.collect()


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Yield a future per selected case. Cases run concurrently because each is too small to keep the cores busy."""
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (data_fixture, name): pool.submit(
            run_and_compare, spark, request.getfixturevalue(data_fixture), name
        )
        for data_fixture, name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query(outcomes, case):
    outcomes[case].result()


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
