"""Test that each query with an SQL definition returns the same rows as that definition.

Query planning dominates the runtime on tables this small, so the selected cases run concurrently.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from inspect import getmembers, isfunction

import pytest
from pyspark.sql import SparkSession

from loanloom.definitions import list_definition_names
from tests.comparison import assert_matches_reference

PACKAGES = (
    "jobs",
    "streaming",
    "payments",
    "history",
    "scoring",
    "reports",
    "quality",
    "plans",
)
QUERIES: dict[str, Callable] = {
    name: query
    for package in PACKAGES
    for name, query in getmembers(
        import_module(f"loanloom.{package}.queries"), isfunction
    )
    if name in list_definition_names() and query.__module__.endswith(".queries")
}
SESSION_FIXTURE_BY_BOOK = {
    "awkward_book": "cluster_like",
    "small_book": "spark",
    "empty_book": "spark",
}
# By default, these queries also run the large-table code paths on edge-case data. The rest do so in exhaustive runs.
ALWAYS_LARGE = {"analytics_mart", "customer_history", "pricing_outliers"}
CASES = [
    pytest.param(book, name, marks=() if runs_by_default else pytest.mark.exhaustive)
    for book in SESSION_FIXTURE_BY_BOOK
    for name in QUERIES
    for runs_by_default in [
        book == "small_book" or book == "awkward_book" and name in ALWAYS_LARGE
    ]
]


def compare(session: SparkSession, name: str, data_dir: str) -> None:
    assert_matches_reference(QUERIES[name](session, data_dir), name, data_dir)


@pytest.fixture(scope="module")
def comparisons(
    request: pytest.FixtureRequest,
) -> Iterator[dict[tuple[str, str], Future]]:
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    get_fixture = request.getfixturevalue
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (book, name): pool.submit(
            compare, get_fixture(SESSION_FIXTURE_BY_BOOK[book]), name, get_fixture(book)
        )
        for book, name in ((case["book"], case["name"]) for case in selected_cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("book", "name"), CASES)
def test_query_matches_sql_definition(comparisons, book, name):
    comparisons[book, name].result()
