"""Test each query against its reference SQL in DuckDB on typical, edge-case and empty datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import assert_matches_sql
from tillhouse.plain_sql import get_plain_sql
from tillhouse.queries import QUERIES

CASES = [
    (name, dataset)
    for name, query in QUERIES.items()
    for dataset in (
        ("small", "awkward", "empty") if get_plain_sql(query) else ("empty",)
    )
]


def check(spark, name, data_dir):
    """Assert that the query matches its reference SQL.

    Estimates and models have no reference SQL and are tested separately, so they are only checked on empty input.
    """
    query = QUERIES[name]
    if get_plain_sql(query):
        assert_matches_sql(query(spark, data_dir), query, data_dir)
    else:
        assert query(spark, data_dir).collect() == []


@pytest.fixture(scope="module")
def checks(request, spark, data_dirs):
    """Yield a future for each selected case. Cases run concurrently because a small query leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(
                check, spark, case["name"], data_dirs[case["data"]]
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_query_returns_expected_rows(checks, name, data):
    checks[name, data].result()
