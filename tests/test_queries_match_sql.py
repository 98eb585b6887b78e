"""Check that every query with reference SQL returns the same columns, types and rows as that SQL in DuckDB.

Each query runs on the stored tables, and on edge-case tables with skewed groups sliced and an unusual session time zone.
"""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import lotwise.queries
from lotwise.relational.ordered import MAX_GROUP_ROWS_CONF
from tests.support.comparison import assert_same_table, run_sql


def queries_with_sql():
    module_names = {
        module_info.name
        for module_info in pkgutil.iter_modules(lotwise.queries.__path__)
    }
    for name in sorted(name for name in module_names if f"{name}_sql" in module_names):
        module = importlib.import_module(f"lotwise.queries.{name}")
        statements = vars(importlib.import_module(f"lotwise.queries.{name}_sql"))
        for query_name, query in inspect.getmembers(module, inspect.isfunction):
            if query.__module__ == module.__name__ and query_name.upper() in statements:
                yield pytest.param(query, statements[query_name.upper()], id=query_name)


@pytest.fixture(scope="module")
def results(request, spark, small_dir, awkward_dir):
    """Submit all selected test cases to a thread pool, because a small query uses only one core."""
    edge_case_session = spark.newSession()
    edge_case_session.conf.set(MAX_GROUP_ROWS_CONF, 12)
    edge_case_session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    inputs = {
        "stored": (spark.newSession(), small_dir),
        "awkward": (edge_case_session, awkward_dir),
    }

    def run_query_and_sql(tables, query, sql):
        session, data_dir = inputs[tables]
        return query(session, data_dir).toArrow(), run_sql(data_dir, sql)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["tables"], case["query"]): pool.submit(run_query_and_sql, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["stored", "awkward"])
@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
def test_query_matches_reference_sql(results, tables, query, sql):
    assert_same_table(*results[tables, query].result())
