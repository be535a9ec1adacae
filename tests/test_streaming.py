"""Tests for streaming jobs with mid-batch failures and out-of-order data."""

import os
from datetime import date, datetime

import pytest

from balancete.jobs.loading import load_statements
from balancete.schemas import (
    DAILY_INGESTION_STATS,
    DOWNLOADS,
    FILE_LOG,
    INCIDENTS,
    LEDGER,
    LOADED_KEYS,
    QUARANTINE,
    RAW_STATEMENTS,
    REGISTRY,
    RESTATED_ACCOUNTS,
    TOP_SPENDERS,
)
from balancete.streaming import ingestion, monitors
from balancete.streaming.batches import StreamConfig
from tests.builders import (
    HEADER,
    NOON,
    archive,
    entry,
    make_df,
    ledger,
    line,
    statements,
    write_files,
)
from tests.helpers import get_record_outcomes, rows, stopping_at, unreadable


@pytest.fixture
def progress(tmp_path):
    return StreamConfig(str(tmp_path / "progress"))


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends rows to a Parquet directory and returns a stream over it."""

    def append_and_read_stream(df):
        df.write.parquet(str(tmp_path / "inbox"), mode="append")
        return spark.readStream.schema(df.schema).parquet(str(tmp_path / "inbox"))

    return append_and_read_stream


def test_watch_folder_loads_each_file_exactly_once(
    spark, registered, progress, tmp_path
):
    def ingest_available_files():
        ingestion.watch_folder(registered, folder, progress)

    content = f"{HEADER}\n;1;X;0;5\n;9;X;0;5"
    folder = write_files(tmp_path / "in box", {"a (1).csv": content, "bad.csv": "DATA"})
    with stopping_at(registered, "append", FILE_LOG):
        ingest_available_files()
    ingest_available_files()
    write_files(tmp_path / "in box", {"late/b.csv": content, "b.csv.tmp": content})
    os.utime(f"{folder}/late/b.csv", (86_400, 86_400))
    ingest_available_files()

    assert rows(registered.read(LEDGER).select("source_file")) == [
        ("a (1).csv",),
        ("late/b.csv",),
    ]
    assert registered.read(QUARANTINE).count() == 2
    assert rows(registered.read(INCIDENTS).select("subject")) == [("bad.csv",)]
    expected_log = [
        ("a (1).csv", "loaded"),
        ("bad.csv", "skipped"),
        ("late/b.csv", "loaded"),
    ]
    assert rows(registered.read(FILE_LOG)) == expected_log


def test_archive_batch_replay_is_idempotent(spark, warehouse, progress, deliver):
    valid_zip = archive(("a.csv", f"{HEADER}\n;1\n;1"))
    download_rows = [
        ("a.zip", 200, NOON, valid_zip),
        ("cut.zip", 200, NOON, valid_zip[:50]),
    ]
    downloads = deliver(make_df(spark, download_rows, DOWNLOADS))
    with stopping_at(warehouse, "append", INCIDENTS):
        ingestion.expand_arriving_archives(
            warehouse, downloads, progress
        ).awaitTermination()
    ingestion.expand_arriving_archives(
        warehouse, downloads, progress
    ).awaitTermination()

    assert rows(warehouse.read(RAW_STATEMENTS).select("record_no")) == [(0,), (1,)]
    assert rows(warehouse.read(INCIDENTS).select("problem")) == [("damaged_archive",)]


@pytest.mark.parametrize(
    "stop_before", [LEDGER, QUARANTINE, LOADED_KEYS], ids=lambda t: t.name
)
def test_duplicates_are_detected_across_batches_and_restarts(
    spark, registered, progress, deliver, stop_before
):
    undated = line(text=None, dated=None)
    records = statements(spark, undated, line("x"), undated, line(file="other"))
    with stopping_at(registered, "append", stop_before):
        initial_stream = deliver(records.filter("record_no < 2"))
        ingestion.load_arriving_records(
            registered, initial_stream, progress
        ).awaitTermination()
    full_stream = deliver(records.filter("record_no >= 2"))
    ingestion.load_arriving_records(
        registered, full_stream, progress
    ).awaitTermination()
    assert get_record_outcomes(registered) == [
        "loaded",
        "bad_key",
        "duplicate",
        "loaded",
    ]


def test_small_batch_does_not_scan_ledger_or_unrelated_key_buckets(
    spark, registered, progress, deliver
):
    def ingest_batch(new_records):
        input_stream = deliver(new_records)
        ingestion.load_arriving_records(
            registered, input_stream, progress
        ).awaitTermination()

    lines = [line(file=f"file {i}") for i in (*range(20), 0)]
    records = statements(spark, *lines, line("2", file="file 0"))
    load_statements(registered, records.filter("record_no < 10"))
    ingest_batch(records.filter("record_no BETWEEN 10 AND 19"))

    keys = registered.read(LOADED_KEYS)
    bucket = keys.filter("source_file = 'file 0'").first().file_bucket
    other_bucket_files = [
        path for path in keys.inputFiles() if f"file_bucket={bucket}/" not in path
    ]
    with unreadable(other_bucket_files + registered.read(LEDGER).inputFiles()):
        ingest_batch(records.filter("record_no >= 20"))
    assert get_record_outcomes(registered) == [*["loaded"] * 20, "duplicate", "loaded"]


def test_late_records_are_aggregated_by_received_date(
    spark, warehouse, progress, deliver
):
    old_timestamp = datetime(2001, 1, 1, 23, 59)
    with stopping_at(warehouse, "replace", DAILY_INGESTION_STATS):
        initial_stream = deliver(
            statements(spark, line(), line(received=old_timestamp))
        )
        monitors.monitor_intake(warehouse, initial_stream, progress).awaitTermination()
    full_stream = deliver(statements(spark, line("x", "y", received=old_timestamp)))
    monitors.monitor_intake(warehouse, full_stream, progress).awaitTermination()
    expected = [(old_timestamp.date(), 2, 1, 1, 0), (NOON.date(), 1, 0, 0, 0)]
    assert rows(warehouse.read(DAILY_INGESTION_STATS)) == expected


def test_running_query_publishes_top_spenders_after_each_batch(
    spark, registered, progress, deliver
):
    def await_top_spenders():
        query.processAllAvailable()
        return rows(registered.read(TOP_SPENDERS).filter("place = 1").drop("place"))

    input_stream = deliver(ledger(spark, entry(1, 10)))
    stream_config = StreamConfig(progress.folder, 1)
    insurers = registered.read(REGISTRY)
    query = monitors.track_top_spenders(
        registered, input_stream, stream_config, insurers, date(2024, 12, 31)
    )
    try:
        assert await_top_spenders() == [(3, "ALFA", 10), (12, "ALFA", 10)]
        deliver(
            ledger(spark, entry(1, 1), entry(2, 50, dated="2024-01-01")).coalesce(1)
        )
        assert await_top_spenders() == [(3, "ALFA", 11), (12, "BETA", 50)]
    finally:
        query.stop()


def test_reverted_account_is_removed_from_restated_accounts(
    spark, registered, progress, deliver
):
    def ingest_and_get_restatements(closing: str, month: int):
        record = line(closing=closing, received=datetime(2025, month, 1))
        input_stream = deliver(statements(spark, record))
        insurers = registered.read(REGISTRY)
        monitors.track_restatements(
            registered, input_stream, progress, insurers
        ).awaitTermination()
        return rows(
            registered.read(RESTATED_ACCOUNTS).select("first_closing", "latest_closing")
        )

    assert ingest_and_get_restatements("20", month=2) == []
    assert ingest_and_get_restatements("10", month=1) == [(10, 20)]
    assert ingest_and_get_restatements("10", month=3) == []


def test_restatement_tracking_recovers_from_failure_without_state_store(
    spark, registered, progress, deliver
):
    def run_tracker(input_stream, stream_config=progress):
        query = monitors.track_restatements(
            registered, input_stream, stream_config, registered.read(REGISTRY)
        )
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
        restated_accounts = registered.read(RESTATED_ACCOUNTS)
        return rows(
            restated_accounts.select("first_closing", "latest_closing", "n_records")
        )

    records = statements(
        spark, line(), line(account="42"), line(closing="11"), line(closing="12")
    )
    assert run_tracker(deliver(records.filter("record_no < 2"))) == []
    full_stream = deliver(records.filter("record_no >= 2"))
    with stopping_at(registered, "replace_partitions", RESTATED_ACCOUNTS):
        run_tracker(full_stream)
    assert run_tracker(full_stream) == [(10, 12, 3)]
    assert run_tracker(full_stream, StreamConfig(f"{progress.folder}-anew")) == [
        (10, 12, 3)
    ]
