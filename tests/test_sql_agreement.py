"""Tests that every query with reference SQL returns exactly the same rows and types as that SQL."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import meterbook
from meterbook.crosscheck import get_reference_sql
from tests.support import assert_matches_sql


def _discover_queries_with_sql():
    """Yield the query functions that have reference SQL.

    Only packages with a sql/ directory are imported; others may need optional extras.
    """
    for package in sorted(
        path.parent for path in Path(meterbook.__file__).parent.glob("*/sql")
    ):
        for module_info in pkgutil.iter_modules(
            [package], f"meterbook.{package.name}."
        ):
            module = importlib.import_module(module_info.name)
            for _, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module_info.name and get_reference_sql(
                    function
                ):
                    yield function


QUERIES = list(_discover_queries_with_sql())


def test_every_sql_file_has_matching_query():
    sql_files = Path(meterbook.__file__).parent.glob("*/sql/*.sql")
    assert sorted(path.stem for path in sql_files) == sorted(
        q.__name__ for q in QUERIES
    )


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield futures for the selected comparisons, keyed by (query, dataset).

    Comparisons run concurrently because a single one leaves most cores idle.
    """

    def compare(query, data_dir):
        assert_matches_sql(query(spark.newSession(), data_dir), query, data_dir)

    cases = [
        (item.callspec.params["query"], item.callspec.params["dataset"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (query, dataset): pool.submit(compare, query, request.getfixturevalue(dataset))
        for query, dataset in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["small_data", "awkward_data"])
@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query, dataset):
    comparisons[query, dataset].result()
