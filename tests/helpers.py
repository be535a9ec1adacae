"""Test helpers for querying a data directory, comparing results, and injecting job failures."""

from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import duckdb
import pytest
from pyspark.sql import DataFrame

from balancete.schemas import LEDGER, QUARANTINE, Table
from balancete.sources.warehouse import Warehouse


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run DuckDB SQL over the Parquet tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return run_sql(data_dir, sql)[1]


def rows(result) -> list[tuple]:
    """Return the rows of a DataFrame or an iterable as sorted tuples, nulls first."""
    records = result.collect() if isinstance(result, DataFrame) else result
    return sorted(
        map(tuple, records),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal, ignoring order and floating-point rounding errors."""
    actual, expected = rows(actual), rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in expected_row
            )
    assert len(actual) == len(expected)


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(warehouse: Warehouse, method: str, table: Table):
    """Simulate a job failure just before the given write method runs on `table`."""
    original_write = getattr(warehouse, method)

    def fail_or_write(target, *args, **kwargs):
        if target.name == table.name:
            raise Stopped(f"Stopped before {method} of {table.name}")
        original_write(target, *args, **kwargs)

    with patch.object(warehouse, method, fail_or_write):
        with pytest.raises(Exception, match="Stopped before"):
            yield


@contextmanager
def unreadable(locations: list[str]):
    """Temporarily corrupt the files so that a job fails if it reads any of them."""
    contents = {
        path: path.read_bytes()
        for path in (Path(urlparse(uri).path) for uri in locations)
    }
    assert contents
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in contents.items():
        path.write_bytes(content)


def get_record_outcomes(warehouse: Warehouse) -> list[str]:
    """Return 'loaded' or the quarantine reason for each stored record, ordered by `record_no`."""
    loaded_df = warehouse.read(LEDGER).selectExpr("record_no", "'loaded'")
    quarantined_df = warehouse.read(QUARANTINE).select("record_no", "reason")
    return [outcome for _, outcome in rows(loaded_df.union(quarantined_df))]


def ledger_rows(warehouse: Warehouse, table: Table = LEDGER) -> list[tuple]:
    return rows(warehouse.read(table).select(*LEDGER.columns))
