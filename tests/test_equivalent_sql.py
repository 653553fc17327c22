"""Test that every query with a SQL equivalent returns the same result as that SQL.

Each query runs on the sample tables and on edge-case tables with nulls, ties and duplicates.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import assert_matches_sql
from tillroll.equivalent_sql import equivalent_sql
from tillroll.registry import QUERIES


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, tangled_dir):
    """Run the selected comparisons concurrently up front, as one small query leaves cores idle."""
    data_dirs = {"sample": str(data_root / "sf0.001"), "tangled": tangled_dir}

    def compare(name, tables):
        assert_matches_sql(
            QUERIES[name](spark, data_dirs[tables]), QUERIES[name], data_dirs[tables]
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if equivalent_sql(query)]
)
@pytest.mark.parametrize("tables", ["sample", "tangled"])
def test_query_matches_equivalent_sql(comparisons, name, tables):
    comparisons[name, tables].result()
