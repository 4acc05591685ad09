"""Test that every query with an exact result returns the same rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest
from pyspark import inheritable_thread_target

from aquifold.cli import get_query_registry
from tests.support import assert_matches_sql

QUERIES = get_query_registry()
SQL_STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if find_spec(f"{query.__module__}_sql")
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}


@pytest.fixture(scope="module")
def comparisons(spark, data_dir):
    """Run the comparisons concurrently, since queries on small tables mostly wait on many short Spark jobs."""

    def compare(name):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), SQL_STATEMENTS[name], data_dir
        )

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(inheritable_thread_target(spark)(compare), name)
            for name in SQL_STATEMENTS
        }


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
