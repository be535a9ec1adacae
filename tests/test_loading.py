"""Tests for loading files and records, including reruns and recovery from interrupted loads."""

import logging
from datetime import date

import pytest
from pyspark.sql import functions as F

from balancete.analytics.rankings import top_spender_totals, top_spenders
from balancete.jobs import loading
from balancete.jobs.importing import import_and_report, import_files, import_folder
from balancete.jobs.resuming import load_pending_files
from balancete.operators.joins import find_orphan_rows
from balancete.operators.statements import get_accepted_statements, split_statements
from balancete.plans.loading_sql import LOAD_LEDGER
from balancete.schemas import (
    FILE_LOG,
    INCIDENTS,
    LEDGER,
    LEDGER_VALUES,
    QUARANTINE,
    RECORD_ID,
    REGISTRY,
    REGISTRY_FILE_NAME,
    REGISTRY_LINES,
    REGISTRY_QUARANTINE,
    STATEMENT_LINES,
)
from balancete.sources.datasets import read_tables
from balancete.sources.folders import discover_files, read_folder
from balancete.sources.warehouse import Warehouse
from balancete.streaming.batches import StreamConfig
from balancete.streaming.ingestion import watch_folder
from tests.builders import (
    RAW_CLAIMS_DESCRIPTION,
    HEADER,
    files,
    read_files_recursively,
    line,
    make_registry_df,
    statements,
    write_files,
)
from tests.helpers import (
    assert_same_rows,
    get_record_outcomes,
    rows,
    sql_rows,
    stopping_at,
)

# Synthetic uploads with quoted names, names that match after normalization, two column orders
# and invalid records.
INPUT_FILES = {
    REGISTRY_FILE_NAME: """Registro_ANS;Extra;Razao_Social
101;x;ALFA SAÚDE
102;x;BETA MED
103;x;"GAMA; ""G"" LTDA"
104;x;alfa saude
000105;x;DELTA
106;x;SEM MOVIMENTO
""",
    "2024/3T2024.csv": f"""DATA;REG_ANS;EXTRA;DESCRICAO;VL_SALDO_INICIAL;VL_SALDO_FINAL
01/07/2024;101;a;{RAW_CLAIMS_DESCRIPTION};0;1000,50
01/07/2024;102;a;{RAW_CLAIMS_DESCRIPTION};0;1234567,891
29/09/2024;103;a;{RAW_CLAIMS_DESCRIPTION};0;10
30/09/2024;103;a;{RAW_CLAIMS_DESCRIPTION};0;20
""",
    "2024/4T2024.csv": f"""REG_ANS;DATA;DESCRICAO;VL_SALDO_FINAL;VL_SALDO_INICIAL;EXTRA
101;01/10/2024;OUTRAS DESPESAS;9999;0;b
101;01/10/2024;{RAW_CLAIMS_DESCRIPTION};2000,25;0;a
101;01/10/2024;{RAW_CLAIMS_DESCRIPTION};2000,25;0;a
104;2024-10-01;{RAW_CLAIMS_DESCRIPTION};100;0;a
102;01/10/2024;{RAW_CLAIMS_DESCRIPTION};1.234,56;0;a
102;01/10/2024;{RAW_CLAIMS_DESCRIPTION};20;0;a
105;01/10/2024;{RAW_CLAIMS_DESCRIPTION};-0,5;0;a
999;01/10/2024;{RAW_CLAIMS_DESCRIPTION};5000;0;a
103;31/02/2024;{RAW_CLAIMS_DESCRIPTION};700;0;a
103;01/10/2024;{RAW_CLAIMS_DESCRIPTION};800;;a
103;01/10/2024;{RAW_CLAIMS_DESCRIPTION};1e29;0;a
""",
    "2024/no dates.csv": "REG_ANS;DESCRICAO;VL_SALDO_FINAL;VL_SALDO_INICIAL\n101;X;1;0\n",
    "notes.txt": "not a statement",
}
YEAR_END = date(2024, 12, 31)


def test_batch_and_streaming_imports_read_hidden_and_special_character_paths(
    spark, registered, tmp_path
):
    paths = ["_late/2T2025.csv", "a/_3T2025.csv", ".x.csv", "a=b/[1] 100%:*.csv"]
    contents = dict.fromkeys(paths, f"{HEADER}\n;1;X;0;5\n;9;X;0;5") | {
        "a/empty.csv": "",
        "open.csv": f'{HEADER}\n;1;"X;0;5\n;2;X;0;7',
        f".hidden/{REGISTRY_FILE_NAME}": "Registro_ANS;Razao_Social\n1;ALFA\n2;BETA",
    }
    input_dir = write_files(tmp_path / "in", contents)
    files_df = files(spark, contents)
    original_files = read_files_recursively(input_dir)
    assert rows(discover_files(read_folder(spark, input_dir))) == rows(
        discover_files(files_df)
    )

    table_warehouse = Warehouse.scratch(spark)
    folder_warehouse = Warehouse.scratch(spark)
    import_files(table_warehouse, files_df)
    watch_folder(registered, input_dir, StreamConfig(str(tmp_path / "progress")))
    assert rows(import_folder(folder_warehouse, input_dir)) == rows(
        [
            *((path, "ok", 1, 1, 5) for path in paths),
            ("a/empty.csv", "no_header", 0, 0, 0),
            ("open.csv", "unclosed_quote", 2, 0, 12),
        ]
    )
    for table in (LEDGER, QUARANTINE, INCIDENTS):
        expected = rows(table_warehouse.read(table).drop("noticed_at"))
        assert rows(folder_warehouse.read(table).drop("noticed_at")) == expected
        assert rows(registered.read(table).drop("noticed_at")) == expected
    assert expected == [("a/empty.csv", "no_header"), ("open.csv", "unclosed_quote")]
    assert read_files_recursively(input_dir) == original_files


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_many_duplicates_are_quarantined_without_partition_skew(
    spark, registered, set_conf, broadcast_limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    base_columns = {
        name: F.lit(value)
        for name, value in statements(spark, line()).first().asDict().items()
    }
    closing_balance = F.expr("string(if(id % 3 = 0, 0, id))")
    record_columns = base_columns | {
        "record_no": F.col("id"),
        "vl_saldo_final": closing_balance,
    }
    records_df = (
        spark.range(30_000, numPartitions=8).withColumns(record_columns).drop("id")
    )

    accepted_df, rejected_df = split_statements(records_df, registered.read(REGISTRY))
    assert accepted_df.count() == 20_001
    expected = [(record_no, "duplicate") for record_no in range(3, 30_000, 3)]
    assert rows(rejected_df.select("record_no", "reason")) == expected
    assert (
        max(n for _, n in rejected_df.groupBy(F.spark_partition_id()).count().collect())
        < 3000
    )


@pytest.mark.parametrize("stop_at", [None, "append", "replace_partitions"])
def test_records_for_late_arriving_insurers_are_loaded_exactly_once(
    spark, registered, stop_at
):
    records_df = statements(
        spark, line("1"), line("3"), line("03"), line("9"), line("3", "x")
    )
    loading.load_statements(registered, records_df)
    late_registry_df = make_registry_df(spark, ("1", "RENAMED"), ("3", "GAMA"))
    if stop_at:
        with stopping_at(registered, stop_at, QUARANTINE):
            loading.admit_late_insurers(registered, late_registry_df)
    else:
        assert rows(
            loading.admit_late_insurers(registered, late_registry_df).select(
                "record_no"
            )
        ) == [(1,)]

    assert loading.admit_late_insurers(registered, late_registry_df).isEmpty()
    assert get_record_outcomes(registered) == [
        "loaded",
        "loaded",
        "duplicate",
        "unknown_insurer",
        "bad_amount",
    ]
    registry_df = registered.read(REGISTRY).select(*REGISTRY.columns)
    assert rows(registry_df) == [(1, "ALFA"), (2, "BETA"), (3, "GAMA")]


def test_registry_reload_upserts_insurers(spark, warehouse):
    initial_batch = [
        ("1", "L" * 256),
        ("1", "ALFA"),
        ("01", "AGAIN"),
        ("x", "BAD"),
        ("2", "BETA"),
    ]
    for batch in (initial_batch, initial_batch, [("2", None), ("3", "GAMA")]):
        loading.load_registry(warehouse, make_registry_df(spark, *batch))

    registry_df = warehouse.read(REGISTRY).select(*REGISTRY.columns)
    assert rows(registry_df) == [(1, "ALFA"), (2, None), (3, "GAMA")]
    rejected_df = warehouse.read(REGISTRY_QUARANTINE).select("record_no", "reason")
    assert rows(rejected_df) == [(0, "long_name"), (2, "duplicate_key"), (3, "bad_key")]


@pytest.mark.parametrize("stop_first", [False, True])
def test_amounts_with_thousands_separators_are_recovered_exactly_once(
    spark, registered, stop_first
):
    closing_balances = ["1.000,00", "1000", "2.000,5", "2.000,50", "n/a"]
    records_df = statements(
        spark,
        *(line("1", balance) for balance in closing_balances),
        line("9", "3.000,00"),
    )
    loading.load_statements(registered, records_df)

    if stop_first:
        with stopping_at(registered, "replace_partitions", QUARANTINE):
            loading.recover_grouped_amounts(registered)
    else:
        assert rows(
            loading.recover_grouped_amounts(registered).select("record_no")
        ) == [(2,)]

    assert loading.recover_grouped_amounts(registered).isEmpty()
    assert get_record_outcomes(registered) == [
        "bad_amount",
        "loaded",
        "loaded",
        *["bad_amount"] * 3,
    ]


@pytest.mark.parametrize(
    "stop_before", [LEDGER, QUARANTINE], ids=lambda table: table.name
)
def test_interrupted_load_resumes_without_data_loss_or_duplicates(
    spark, registered, stop_before
):
    records_df = statements(
        spark,
        *(line(key, file=file) for file in ("a", "b", "c") for key in ("1", "1", "9")),
    )
    assert load_pending_files(registered, records_df.filter("source_file = 'b'")) == 1
    with stopping_at(registered, "append", stop_before):
        load_pending_files(registered, records_df, files_per_wave=1)

    assert load_pending_files(registered, records_df) == 2
    assert load_pending_files(registered, records_df) == 0
    assert (
        get_record_outcomes(registered)
        == ["loaded", "duplicate", "unknown_insurer"] * 3
    )
    assert registered.read(FILE_LOG).filter("outcome = 'loaded'").count() == 3


@pytest.mark.parametrize(
    "left_in", ["ledger/_temporary/0/task_1_0001_m_000000", "ledger"]
)
def test_orphan_files_from_interrupted_write_do_not_cause_duplicates(
    spark, registered, left_in
):
    """A killed process leaves completed task output uncommitted, or committed but unregistered."""
    records_df = statements(spark, line("1"), line("2"))
    with stopping_at(registered, "append", LEDGER):
        load_pending_files(registered, records_df)
    partial_df = get_accepted_statements(records_df, registered.read(REGISTRY)).filter(
        "record_no = 0"
    )
    partial_df.drop("data_ref").write.parquet(
        f"{registered.folder}/{left_in}/data_ref=2024-10-01"
    )

    load_pending_files(registered, records_df)
    assert get_record_outcomes(registered) == ["loaded", "loaded"]


def test_load_is_complete_and_consistent_regardless_of_partitioning(
    spark, warehouse, sample_dir, no_broadcast
):
    records_df, registry_df = read_tables(
        spark, sample_dir, STATEMENT_LINES, REGISTRY_LINES
    )
    loading.load_tables(
        warehouse, records_df.repartition(13), registry_df.repartition(3)
    )

    ledger_df = warehouse.read(LEDGER)
    assert_same_rows(
        ledger_df.select(*RECORD_ID, *LEDGER_VALUES), sql_rows(sample_dir, LOAD_LEDGER)
    )
    stored_ids_df = ledger_df.select(*RECORD_ID).union(
        warehouse.read(QUARANTINE).select(*RECORD_ID)
    )
    assert rows(stored_ids_df) == rows(records_df.select(*RECORD_ID))
    assert find_orphan_rows(ledger_df, warehouse.read(REGISTRY)).isEmpty()
