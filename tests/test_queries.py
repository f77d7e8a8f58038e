"""Check that every named query with a reference SQL file matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor, wait
from importlib import import_module

import pytest

from forecourt.plans.cross_check import load_duckdb_sql, find_sql_files
from tests.support import assert_same_rows, recorded_plans, run_in_duckdb

QUERIES = {
    name: query
    for name, path in sorted(find_sql_files().items())
    if (
        query := getattr(
            import_module(f"forecourt.plans.{path.parent.name}.queries"), name, None
        )
    )
}


@pytest.fixture(scope="module")
def plans():
    """Record the execution plans of the queries' intermediate writes and final results."""
    with recorded_plans() as recorded:
        yield recorded


@pytest.fixture(scope="module")
def results(request, spark, data_dir, plans):
    """Yield a future for each selected query's result. The queries are small, so they run concurrently."""
    selected = [
        item
        for item in request.session.items
        if item.function is test_query_equals_its_sql
    ]
    names = [item.callspec.params["name"] for item in selected] or QUERIES
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in names
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query_equals_its_sql(name, results, data_dir):
    rows = results[name].result()
    assert rows.num_rows > 0
    assert_same_rows(rows, run_in_duckdb(load_duckdb_sql(name), data_dir))


@pytest.mark.parametrize(
    "node", ["CartesianProduct", "NestedLoopJoin", "BatchEvalPython"]
)
def test_query_plans_have_no_cross_joins_or_row_wise_python_udfs(node, results, plans):
    wait(results.values())
    assert len(plans) >= len(results)
    assert not [plan for plan in plans if node in plan]
