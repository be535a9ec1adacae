"""Tests that catalog queries return the same columns and rows as their reference SQL, if any."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from balancete.plans.catalog import all_queries
from tests.helpers import assert_same_rows, run_sql


def _get_reference_sql(query) -> str | None:
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


QUERIES = all_queries()
REFERENCE_SQL = {
    name: sql for name, query in QUERIES.items() if (sql := _get_reference_sql(query))
}


@pytest.fixture(scope="module")
def results(request, spark, sample_dir, awkward_dir, empty_dir):
    """Run the selected tests' queries in a thread pool, since one query leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def run_query(name: str, folder: str):
        result = QUERIES[name](spark, data_dirs[folder])
        return result.columns, result.collect()

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    cases = [
        (test.callspec.params["name"], test.callspec.params["folder"])
        for test in selected_tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(request, results, name, folder):
    expected_columns, expected_rows = run_sql(
        request.getfixturevalue(f"{folder}_dir"), REFERENCE_SQL[name]
    )
    actual_columns, actual_rows = results[name, folder].result()
    assert actual_columns == expected_columns
    assert_same_rows(actual_rows, expected_rows)


@pytest.mark.parametrize("folder", ["empty"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in REFERENCE_SQL]
)
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    results, name, folder
):
    assert results[name, folder].result()[1] == []
