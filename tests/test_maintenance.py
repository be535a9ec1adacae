"""Tests for the correctness and idempotency of table maintenance and refresh jobs."""

from datetime import date, datetime

import pytest

from balancete.jobs import maintenance, refreshing
from balancete.jobs.loading import load_statements
from balancete.operators.statements import get_accepted_statements
from balancete.schemas import (
    BALANCES,
    HISTORY,
    LEDGER,
    QUARANTINE,
    REGISTRY,
    REJECTED_RECORDS,
)
from tests.builders import (
    NORMALIZED_CLAIMS_DESCRIPTION,
    entry,
    ledger,
    line,
    registry,
    make_registry_df,
    statements,
)
from tests.helpers import ledger_rows, rows, stopping_at, unreadable

AS_OF = date(2026, 1, 1)
OLD = entry(dated="2023-12-31")
UNDATED = entry(dated=None)
LATER = datetime(2025, 6, 1)


def list_partition_files(warehouse, partition_date: str) -> list[str]:
    return [
        path for path in warehouse.read(LEDGER).inputFiles() if partition_date in path
    ]


def test_only_delivered_quarters_are_replaced(spark, warehouse):
    july_entry = entry(dated="2024-07-01")
    warehouse.append(
        LEDGER, ledger(spark, OLD, UNDATED, july_entry, entry(2, dated="2024-12-31"))
    )
    july_files = list_partition_files(warehouse, "2024-07-01")
    records = statements(
        spark, line(closing="77"), line(dated="31/12/2023"), line(dated="?")
    )

    for _ in range(2):
        accepted = get_accepted_statements(records, registry(spark, {1: "ALFA"}))
        maintenance.replace_quarters(warehouse, accepted, AS_OF)
        new_entry = entry(closing=77, text=NORMALIZED_CLAIMS_DESCRIPTION)
        assert ledger_rows(warehouse) == rows([OLD, UNDATED, july_entry, new_entry])
        assert rows(warehouse.read(REJECTED_RECORDS).select("record_no")) == [
            (1,),
            (2,),
        ]
        assert list_partition_files(warehouse, "2024-07-01") == july_files


def test_compaction_keeps_first_source_file_and_finds_no_duplicates_on_rerun(
    spark, registered
):
    load_statements(
        registered, statements(spark, line(file="b"), line(file="a"), line("2"))
    )
    columns = ["reg_ans", "source_file", "n_copies"]

    maintenance.compact_ledger(registered)
    assert rows(registered.read(LEDGER).select(columns)) == [
        (1, "a", 2),
        (2, "in/4T2024.csv", 1),
    ]
    maintenance.compact_ledger(registered)
    assert rows(registered.read(LEDGER).select(columns)) == [
        (1, "a", 1),
        (2, "in/4T2024.csv", 1),
    ]


def test_purge_deletes_inactive_rows_and_skips_unaffected_partitions(spark, warehouse):
    inactive_entries = [
        entry(9, dated=day) for day in (None, "2024-10-01", "2022-01-01")
    ]
    warehouse.append(LEDGER, ledger(spark, OLD, entry(), entry(), *inactive_entries))
    old_files = list_partition_files(warehouse, "2023-12-31")
    active_insurers = registry(spark, {1: "ALFA"})

    assert rows(maintenance.purge_inactive(warehouse, active_insurers)) == [(9, 3, 30)]
    assert maintenance.purge_inactive(warehouse, active_insurers).isEmpty()
    assert ledger_rows(warehouse) == [OLD, entry(), entry()]
    assert list_partition_files(warehouse, "2023-12-31") == old_files != []


def test_expired_rows_move_to_history_exactly_once(spark, warehouse):
    retained = [UNDATED, entry(dated="2024-01-01")]
    warehouse.append(LEDGER, ledger(spark, OLD, OLD, *retained))
    with stopping_at(warehouse, "replace_partitions", LEDGER):
        maintenance.expire_old_years(warehouse, AS_OF)
    assert len(ledger_rows(warehouse)) == 4

    assert maintenance.expire_old_years(warehouse, AS_OF) == [date(2023, 12, 31)]
    assert maintenance.expire_old_years(warehouse, AS_OF) == []
    assert (ledger_rows(warehouse), ledger_rows(warehouse, HISTORY)) == (
        retained,
        [OLD] * 2,
    )

    warehouse.append(LEDGER, ledger(spark, OLD))
    maintenance.expire_old_years(warehouse, AS_OF)
    assert (ledger_rows(warehouse), ledger_rows(warehouse, HISTORY)) == (
        retained,
        [OLD] * 3,
    )


@pytest.mark.parametrize("order", [("first", "fix"), ("fix", "first", "first")])
def test_merge_keeps_latest_restatement_regardless_of_order(spark, warehouse, order):
    records = statements(
        spark,
        line(closing="10", file="first"),
        line(closing="20", file="first", account="42"),
        line(closing="11", file="fix", dated="31/12/2024", received=LATER),
    )
    for source_file in order:
        batch = records.filter(records.source_file == source_file)
        refreshing.merge_restatements(warehouse, batch, registry(spark, {1: "ALFA"}))
    balances = warehouse.read(BALANCES).select("cd_conta", "vl_saldo_final")
    assert rows(balances) == [("41", 11), ("42", 20)]


def test_merge_does_not_read_or_rewrite_unaffected_shards(spark, warehouse):
    insurers = registry(spark, dict.fromkeys(range(100), "NAME"))
    initial_records = [
        line(str(key), dated=day)
        for key in range(100)
        for day in ("1/7/2024", "1/10/2024")
    ]
    refreshing.merge_restatements(
        warehouse, statements(spark, *initial_records), insurers
    )
    balances = warehouse.read(BALANCES)
    shard = (
        balances.filter("reg_ans = 1 AND quarter_start = '2024-10-01'").first().shard
    )
    unaffected_files = [path for path in balances.inputFiles() if shard not in path]
    assert len(unaffected_files) >= 2 * refreshing.SHARDS_PER_QUARTER - 1

    with unreadable(unaffected_files):
        correction = statements(spark, line("1", "11", received=LATER))
        refreshing.merge_restatements(warehouse, correction, insurers)
    assert set(unaffected_files) < set(warehouse.read(BALANCES).inputFiles())
    assert rows(warehouse.read(BALANCES).groupBy("vl_saldo_final").count()) == [
        (10, 199),
        (11, 1),
    ]


def test_merge_does_not_shuffle_unmatched_balances_with_updates(spark, warehouse):
    insurers = registry(spark, {1: "ALFA"})
    initial_records = statements(spark, line(), line(account="42"), line(account="43"))
    refreshing.merge_restatements(warehouse, initial_records, insurers)
    correction = statements(
        spark, line(closing="11", received=LATER), line(account="44")
    )
    refreshing.merge_restatements(warehouse, correction, insurers)

    balances = warehouse.read(BALANCES)
    codes_by_file = balances.groupBy("_metadata.file_path").agg(
        {"cd_conta": "collect_list"}
    )
    assert sorted(sorted(codes) for _, codes in codes_by_file.collect()) == [
        ["41", "44"],
        ["42", "43"],
    ]
    assert rows(balances.filter("vl_saldo_final = 11").select("cd_conta")) == [("41",)]


def test_refresh_reconciles_records_with_and_without_account_codes(spark, warehouse):
    def make_early_record(key, closing, account, **kwargs):
        return line(key, closing, account=account, file="early", **kwargs)

    def make_late_record(key, closing, account, **kwargs):
        return line(
            key, closing, account=account, file="late", received=LATER, **kwargs
        )

    cases = [
        # A file with no account codes and a duplicate record supersedes an earlier file.
        (make_early_record("1", "10", None), "superseded"),
        (make_early_record("1", "5", None, text="RENT"), "superseded"),
        (make_late_record("1", "10", None), "superseded"),
        (make_late_record("1", "10", " "), "loaded"),
        (make_late_record("1", "1", None), "loaded"),
        # A file with account codes is redelivered without them, and vice versa.
        (make_early_record("2", "20", "41"), "superseded"),
        (make_late_record("2", "20", None), "loaded"),
        (make_early_record("3", "30", None), "superseded"),
        (make_early_record("3", "7", None, text="RENT"), "loaded"),
        (make_late_record("3", "31", "41"), "loaded"),
        # A single file mixes records with and without account codes.
        (make_late_record("4", "40", "41"), "loaded"),
        (make_late_record("4", "2", None), "loaded"),
        (make_late_record("4", "1", None, dated=None), "undated"),
        (make_late_record("4", "1", "41", dated="01/10/2020"), "other_year"),
        (make_late_record("4", "x", None), "bad_amount"),
    ]
    records = statements(spark, *(record for record, _ in cases))
    insurers = make_registry_df(spark, *((key, f"N{key}") for key in "1234"))
    report = refreshing.run_yearly_refresh(
        warehouse, records, insurers, date(2025, 1, 1)
    )

    outcomes = dict(
        warehouse.read(LEDGER).selectExpr("record_no", "'loaded'").collect()
    )
    for table in (REJECTED_RECORDS, QUARANTINE):
        outcomes |= dict(warehouse.read(table).select("record_no", "reason").collect())
    assert [outcomes.get(n, "superseded") for n in range(len(cases))] == [
        expected for _, expected in cases
    ]
    totals = report.filter("n_months = 3").select("operadora", "total")
    assert rows(totals) == [("N1", 11), ("N2", 20), ("N3", 31), ("N4", 42)]


def test_refresh_rejects_records_missing_required_account_code(spark, warehouse):
    records = statements(spark, line(), line(account=None))
    insurers = make_registry_df(spark, ("1", "ALFA"))
    refreshing.run_yearly_refresh(
        warehouse, records, insurers, AS_OF, require_code=True
    )
    assert rows(warehouse.read(REJECTED_RECORDS).select("record_no", "reason")) == [
        (1, "no_account_code")
    ]


def test_yearly_refresh_is_idempotent(spark, registered):
    retained = [OLD, entry(2, 500, dated="2025-10-01")]
    registered.append(
        LEDGER, ledger(spark, entry(1, 999, dated="2025-11-30"), *retained)
    )
    insurers = make_registry_df(spark, ("1", "ALFA NOVA"), ("bad", "X"))
    records = statements(
        spark,
        line("1", "10", dated="01/10/2025"),
        line("1", "11", dated="31/12/2025", received=LATER),
        line("2", "20", dated="01/10/2025"),
    )

    for _ in range(2):
        report = refreshing.run_yearly_refresh(registered, records, insurers, AS_OF)
        assert rows(report) == [(3, 1, "ALFA NOVA", 11), (12, 1, "ALFA NOVA", 11)]
        corrected = entry(1, 11, text=NORMALIZED_CLAIMS_DESCRIPTION, dated="2025-12-31")
        assert ledger_rows(registered) == rows([corrected, *retained])
        status = registered.read(REGISTRY).select(*REGISTRY.columns, "is_active")
        assert rows(status) == [(1, "ALFA NOVA", True), (2, "BETA", False)]
        assert rows(registered.read(QUARANTINE).select("reason")) == [
            ("unknown_insurer",)
        ]
