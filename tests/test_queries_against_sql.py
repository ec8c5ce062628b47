"""Check that every query with DuckDB reference SQL returns the same results as that SQL."""

import importlib

import pytest

from tests.support import assert_same_rows, run_sql
from tierline.session import map_concurrently

QUERY_MODULES = (
    "deliveries",
    "listings",
    "exploration",
    "preparation",
    "evaluation",
    "runs",
    "requests",
    "streams",
)


def discover_queries_with_sql():
    for module in QUERY_MODULES:
        queries = importlib.import_module(f"tierline.queries.{module}")
        statements = vars(importlib.import_module(f"tierline.queries.{module}_sql"))
        for name, query in vars(queries).items():
            if (
                callable(query)
                and not name.startswith("_")
                and name.upper() in statements
            ):
                yield pytest.param((query, statements[name.upper()]), id=name)


@pytest.fixture(scope="module", params=list(discover_queries_with_sql()))
def case(request, spark, small_dir, odd_dir, empty_dir):
    """Return the reference SQL and the Spark result for each dataset. The three runs are concurrent to save time."""
    query, statement = request.param
    data_dirs = [small_dir, odd_dir, empty_dir]
    return statement, dict(
        zip(
            data_dirs,
            map_concurrently(
                spark, lambda data_dir: query(spark, data_dir).toArrow(), data_dirs
            ),
        )
    )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_query_matches_reference_sql(request, case, tables):
    (statement, results), data_dir = case, request.getfixturevalue(tables)
    actual = results[data_dir]
    expected = run_sql(statement, data_dir)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
