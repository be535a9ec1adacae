"""Load tasks stay small even when the session has far too few shuffle partitions for the input."""

import re
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from balancete.jobs.loading import load_tables, recover_grouped_amounts
from balancete.operators import joins
from balancete.plans import loading, loading_sql, maintenance, maintenance_sql
from balancete.schemas import (
    LEDGER,
    REGISTRY_LINES,
    STATEMENT_LINES,
    STORED_LEDGER,
    STORED_REGISTRY,
)
from balancete.scratch import cached, materialize
from balancete.sources import scans
from balancete.sources.datasets import read_table
from tests.builders import (
    entry,
    line,
    add_record_numbers,
    make_registry_df,
    write_data_folder,
)
from tests.helpers import assert_same_rows, run_sql

N_ROWS = 40_000


@pytest.fixture(autouse=True)
def outgrown_session(set_conf, monkeypatch):
    """Lower the size thresholds so that a few thousand rows exceed the limit for one task."""
    monkeypatch.setattr(scans, "MAX_SPLIT_BYTES", 30_000)
    set_conf("spark.sql.shuffle.partitions", "1")
    set_conf("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    set_conf("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")


@pytest.fixture
def keys(spark):
    ids_df = spark.range(N_ROWS, numPartitions=16)
    return materialize(ids_df.select(F.xxhash64("id").alias("reg_ans")), "keys")


@pytest.fixture(scope="module")
def delivery_dir(spark, tmp_path_factory) -> str:
    # Synthetic data: insurer 2 registers late, 3 is unregistered, and some amounts have separators.
    lines = [
        line(
            str(n % 3 + 1),
            f"{n},50" if n % 7 else f"1.{n % 1000:03},00",
            account=str(n),
        )
        for n in range(4000)
    ]
    tables = [
        (STATEMENT_LINES, add_record_numbers(lines + lines[:20])),
        (
            REGISTRY_LINES,
            [(0, "1", "ALFA", None, None, None), (1, "2", "BETA", None, None, None)],
        ),
        (STORED_REGISTRY, [(1, "ALFA")]),
        (
            STORED_LEDGER,
            [entry(closing=n, dated="2025-10-01") for n in range(8000)] + [entry()],
        ),
    ]
    return write_data_folder(tmp_path_factory.mktemp("delivery"), tables)


@contextmanager
def shuffles_split(*first_keys: str):
    """Assert that each key is the leading key of a multi-partition shuffle in some write plan."""
    original_init = DataFrameWriter.__init__
    with patch.object(
        DataFrameWriter, "__init__", autospec=True, side_effect=original_init
    ) as spy:
        yield
    executions = (call.args[1]._jdf.queryExecution() for call in spy.call_args_list)
    plans = "\n".join(execution.executedPlan().toString() for execution in executions)
    shuffles = re.findall(
        r"Exchange hashpartitioning\((\w+)#.*, (\d+)\), [A-Z_]+,", plans
    )
    assert set(first_keys) <= {
        key for key, n_partitions in shuffles if int(n_partitions) > 1
    }


@contextmanager
def lookups_shuffled(*wanted: tuple[str, str]):
    """Disable lookup broadcasts and assert a sort-merge join for each (join key, join type)."""
    original_init = DataFrameWriter.__init__
    with (
        patch.object(joins, "MAX_BROADCAST_BYTES", -1),
        patch.object(
            DataFrameWriter, "__init__", autospec=True, side_effect=original_init
        ) as spy,
    ):
        yield
    executions = (call.args[1]._jdf.queryExecution() for call in spy.call_args_list)
    plans = "\n".join(execution.executedPlan().toString() for execution in executions)
    salted_joins = re.findall(
        r"(\w+Join) \[(\w+)#\w+, salt#\d+\], \[.*?\], (\w+)", plans
    )
    assert {strategy for strategy, _, _ in salted_joins} == {"SortMergeJoin"}
    assert set(wanted) <= {(key, join_type) for _, key, join_type in salted_joins}


def assert_matches_sql(result_df, data_dir: str, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert expected
    assert_same_rows(result_df.select(columns), expected)


def count_rows_per_file(spark, df) -> list[int]:
    parquet_df = spark.read.parquet(*df.inputFiles())
    return [
        n_rows
        for _, n_rows in parquet_df.groupBy("_metadata.file_path").count().collect()
    ]


def test_aggregation_is_split_across_tasks_without_changing_session(spark, keys):
    original_conf = spark.conf.getAll
    row_counts = count_rows_per_file(
        spark, materialize(keys.groupBy("reg_ans").count(), "counts")
    )
    assert sum(row_counts) == N_ROWS and max(row_counts) < N_ROWS / 8
    assert spark.conf.getAll == original_conf
    assert spark.getActiveSession() is spark
    assert spark.sql("SHOW TABLES IN global_temp LIKE 'balancete_*'").isEmpty()


def test_single_date_partition_is_written_by_multiple_tasks(spark, warehouse, keys):
    literals = {name: F.lit(value) for name, value in zip(LEDGER.columns, entry())}
    warehouse.append(LEDGER, keys.withColumns(literals | {"reg_ans": F.col("reg_ans")}))
    row_counts = count_rows_per_file(spark, warehouse.read(LEDGER))
    assert sum(row_counts) == N_ROWS and max(row_counts) <= N_ROWS / 8


def test_materialize_keeps_input_cached(keys):
    with cached(keys):
        assert materialize(keys, "keys").count() == N_ROWS
        assert keys.storageLevel.useMemory


def test_late_arriving_insurers_are_loaded_in_small_tasks(spark, delivery_dir):
    with shuffles_split("key_hash", "reg_ans", "record_no", "data_ref"):
        result_df = loading.admit_late_insurers(spark, delivery_dir)
    assert_matches_sql(result_df, delivery_dir, loading_sql.ADMIT_LATE_INSURERS)


def test_refresh_selects_current_balances_in_small_tasks(spark, delivery_dir):
    with shuffles_split("reg_ans", "data_ref"):
        result_df = maintenance.yearly_refresh(spark, delivery_dir)
    assert_matches_sql(result_df, delivery_dir, maintenance_sql.YEARLY_REFRESH)


def test_rejects_are_quarantined_in_small_tasks(spark, delivery_dir):
    with shuffles_split("key_hash", "reason"):
        result_df = loading.quarantine_rejects(spark, delivery_dir)
    assert_matches_sql(result_df, delivery_dir, loading_sql.QUARANTINE_REJECTS)


def test_append_deduplicates_in_small_tasks(spark, delivery_dir):
    with shuffles_split("reg_ans", "data_ref"):
        result_df = maintenance.append_ledger(spark, delivery_dir)
    assert_matches_sql(result_df, delivery_dir, maintenance_sql.APPEND_LEDGER)


def test_both_tables_are_loaded_in_small_tasks(spark, delivery_dir):
    with shuffles_split("key_hash", "data_ref", "reason"):
        result_df = loading.load_tables(spark, delivery_dir)
    assert_matches_sql(result_df, delivery_dir, loading_sql.LOAD_TABLES)


def test_reconciliation_counts_duplicates_in_small_tasks(spark, delivery_dir):
    with shuffles_split("source_file"):
        result_df = loading.load_reconciliation(spark, delivery_dir)
    assert_matches_sql(result_df, delivery_dir, loading_sql.LOAD_RECONCILIATION)


def test_amounts_are_repaired_in_small_tasks(spark, delivery_dir):
    with shuffles_split("key_hash", "reg_ans", "data_ref"):
        result_df = loading.repair_amounts(spark, delivery_dir)
    assert_matches_sql(result_df, delivery_dir, loading_sql.REPAIR_AMOUNTS)


def test_chunked_load_selects_first_records_in_small_tasks(spark, delivery_dir):
    with shuffles_split("source_file", "data_ref"):
        result_df = loading.load_ledger_literal(spark, delivery_dir)
    assert_matches_sql(result_df, delivery_dir, loading_sql.LOAD_LEDGER_LITERAL)


def test_quarantine_does_not_broadcast_large_duplicate_set(spark, delivery_dir):
    with lookups_shuffled(("key", "Inner")):
        result_df = loading.quarantine_rejects(spark, delivery_dir)
    assert_matches_sql(result_df, delivery_dir, loading_sql.QUARANTINE_REJECTS)


def test_load_does_not_broadcast_large_registry_or_duplicate_set(spark, delivery_dir):
    with lookups_shuffled(("reg_ans", "LeftOuter"), ("key", "Inner")):
        result_df = loading.load_tables(spark, delivery_dir)
    assert_matches_sql(result_df, delivery_dir, loading_sql.LOAD_TABLES)


def test_repaired_records_join_large_ledger_without_broadcast(spark, delivery_dir):
    with lookups_shuffled(("key", "Inner"), ("key", "LeftAnti")):
        result_df = loading.repair_amounts(spark, delivery_dir)
    assert_matches_sql(result_df, delivery_dir, loading_sql.REPAIR_AMOUNTS)


def test_chunked_load_does_not_broadcast_large_registry(spark, delivery_dir):
    with lookups_shuffled(("reg_ans", "LeftOuter")):
        result_df = loading.load_ledger_literal(spark, delivery_dir)
    assert_matches_sql(result_df, delivery_dir, loading_sql.LOAD_LEDGER_LITERAL)


def test_single_row_group_is_loaded_by_multiple_tasks(spark, warehouse, tmp_path):
    # Synthetic records that all share the same insurer and date.
    lines = add_record_numbers(line(closing=f"{n},50") for n in range(N_ROWS))
    data_dir = write_data_folder(tmp_path, [(STATEMENT_LINES, lines)])
    statements_df = read_table(spark, data_dir, STATEMENT_LINES)
    load_tables(warehouse, statements_df, make_registry_df(spark, ("1", "ALFA")))
    row_counts = count_rows_per_file(spark, warehouse.read(LEDGER))
    assert sum(row_counts) == N_ROWS and max(row_counts) <= N_ROWS / 8


def test_repaired_rows_are_written_evenly_with_thousands_of_partitions(
    spark, warehouse, tmp_path, set_conf
):
    # Synthetic records with thousands separators; a few have wrong dates spanning fifty years.
    dates = (f"01/10/{2024 if n % 20 else 1970 + n // 20 % 50}" for n in range(N_ROWS))
    lines = add_record_numbers(
        line(closing="1.000,00", opening=str(n), dated=d) for n, d in enumerate(dates)
    )
    data_dir = write_data_folder(tmp_path, [(STATEMENT_LINES, lines)])
    statements_df = read_table(spark, data_dir, STATEMENT_LINES)
    load_tables(warehouse, statements_df, make_registry_df(spark, ("1", "ALFA")))
    set_conf("spark.sql.shuffle.partitions", "2400")
    recover_grouped_amounts(warehouse)
    row_counts = count_rows_per_file(spark, warehouse.read(LEDGER))
    assert sum(row_counts) == N_ROWS and max(row_counts) <= N_ROWS / 8
