"""Tests for creating, appending to and replacing catalog tables."""

from datetime import date
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import unquote

import pytest
from balancete.schemas import LEDGER
from balancete.scratch import new_scratch_path
from balancete.sources.datasets import read_table
from balancete.sources.warehouse import Warehouse
from tests.builders import entry, read_files_recursively, ledger, registry
from tests.helpers import ledger_rows, rows

JULY = entry(dated="2024-07-15")
OCTOBER = entry(dated="2024-10-01")
UNDATED = entry(dated=None)


def test_append_resolves_columns_by_name_and_keeps_duplicates_until_replace(
    spark, warehouse
):
    input_df = ledger(spark, JULY, UNDATED)
    warehouse.append(LEDGER, input_df)
    warehouse.append(LEDGER, input_df.select(*reversed(input_df.columns)))
    assert ledger_rows(warehouse) == rows([JULY, UNDATED] * 2)

    warehouse.replace(LEDGER, ledger(spark, OCTOBER))
    assert ledger_rows(warehouse) == [OCTOBER]


def test_append_raises_on_missing_column(spark, warehouse):
    with pytest.raises(Exception, match="descricao"):
        warehouse.append(LEDGER, ledger(spark, JULY).drop("descricao"))


def test_append_missing_adds_only_new_rows(spark, warehouse):
    warehouse.append_missing(LEDGER, ledger(spark, UNDATED))
    warehouse.append_missing(LEDGER, ledger(spark, UNDATED, JULY))
    assert ledger_rows(warehouse) == [UNDATED, JULY]


def test_replace_partitions_preserves_other_partitions_and_all_files(spark, tmp_path):
    warehouse = Warehouse(
        spark, "replacing_partitions", str(tmp_path / "it's a 100% folder")
    )
    warehouse.append(LEDGER, ledger(spark, JULY, OCTOBER, UNDATED))
    files_before = read_files_recursively(warehouse.folder)
    december = entry(2, dated="2024-12-31")
    warehouse.replace_partitions(
        LEDGER, ledger(spark, december), clear=[None, date(2024, 10, 1)]
    )

    assert ledger_rows(warehouse) == [JULY, december]
    assert warehouse.dates(LEDGER) == [date(2024, 7, 15), date(2024, 12, 31)]
    assert (
        files_before
        and files_before.items() <= read_files_recursively(warehouse.folder).items()
    )
    assert len(read_files_recursively(tmp_path)) == len(
        read_files_recursively(warehouse.folder)
    )
    superseded_paths = [
        unquote(row.file_path) for row in warehouse.superseded_files().collect()
    ]
    assert len(superseded_paths) == 2
    assert all(
        "/ledger/" in path and "2024-07-15" not in path for path in superseded_paths
    )


def test_append_to_cleared_partition_does_not_restore_old_rows(spark, warehouse):
    warehouse.append(LEDGER, ledger(spark, JULY, OCTOBER))
    warehouse.replace_partitions(LEDGER, ledger(spark), clear=[date(2024, 7, 15)])
    late_entries = [entry(2, dated="2024-07-15"), entry(2, dated="2024-10-01")]
    warehouse.append(LEDGER, ledger(spark, *late_entries))
    assert ledger_rows(warehouse) == [OCTOBER, *late_entries]


def test_failed_replace_leaves_table_unchanged(spark, warehouse):
    warehouse.append(LEDGER, ledger(spark, JULY))
    failing_df = warehouse.read(LEDGER).filter(
        "assert_true(reg_ans < 0, 'made-up failure') IS NULL"
    )
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.replace(LEDGER, failing_df)
    assert ledger_rows(warehouse) == [JULY]


@pytest.mark.parametrize("n_steps", range(1, 5))
def test_replace_interrupted_between_partitions_recovers_on_retry(
    spark, warehouse, n_steps
):
    warehouse.append(LEDGER, ledger(spark, JULY, OCTOBER))
    expected = [UNDATED, entry(2)]
    original_alter = warehouse._alter
    steps = iter(range(n_steps))

    def alter_or_fail(*args, **kwargs):
        next(steps)
        original_alter(*args, **kwargs)

    with patch.object(warehouse, "_alter", alter_or_fail), pytest.raises(StopIteration):
        warehouse.replace(LEDGER, ledger(spark, *expected))
    warehouse.replace(LEDGER, ledger(spark, *expected))
    assert ledger_rows(warehouse) == expected


def test_rejects_sql_injection_in_database_name(spark):
    with pytest.raises(ValueError, match="only letters"):
        Warehouse(spark, "x` LOCATION '/")


def _make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    session = _make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:/shared/"})
    assert new_scratch_path(session, "rows").startswith("hdfs:/shared/balancete/rows-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(_make_stub_session("yarn", {}), "rows")
