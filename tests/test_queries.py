"""Check that each query with a reference SQL definition matches it on dirty test data."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from gaugebook.plans.catalogue import all_queries, has_sql, load_sql
from tests.compare import assert_matches_sql

QUERIES_WITH_SQL = [name for name in all_queries() if has_sql(name)]


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir):
    """Submit the selected queries concurrently, since a single query on small tables leaves most cores idle."""
    tests = [
        item
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(all_queries()[name], spark, awkward_dir) for name in names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_its_sql(results, awkward_db, name):
    assert_matches_sql(results[name].result(), awkward_db, load_sql(name))


def test_every_query_is_documented():
    documented = re.findall(
        r"^\| `(\w+)`",
        (Path(__file__).parents[1] / "docs/queries.md").read_text(),
        re.MULTILINE,
    )
    assert all_queries().keys() <= set(documented)
