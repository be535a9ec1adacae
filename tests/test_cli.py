"""Tests for the CLI, run in-process on the shared test SparkSession."""

import json

import pytest

from balancete.cli import main
from balancete.schemas import REGISTRY_FILE_NAME
from tests.builders import HEADER, read_files_recursively, write_files

# Contents of a synthetic upload directory.
INPUT_FILES = {
    REGISTRY_FILE_NAME: "Registro_ANS;Razao_Social\n1;ALFA",
    "4T2025.csv": f"{HEADER}\n1/10/2025;1;Rent;0;5\n1/10/2025;1;Rent;0;1.000,00",
    "1T2020.csv": f"{HEADER}\n1/1/2020;1;Rent;0;7",
}


@pytest.fixture
def run(warehouse, capsys):
    """Provide a function that runs a CLI command on the test database and returns its stdout."""

    def run_command(command: str, *options: str) -> str:
        assert main([command, "--database", warehouse.database, *options]) == 0
        return capsys.readouterr().out

    return run_command


def test_commands_that_read_from_data_dir(run, awkward_dir, tmp_path):
    staging_args = (
        "--data-dir",
        awkward_dir,
        "--folder",
        str(tmp_path),
        "--as-of",
        "2026-01-01",
    )
    assert main(["stage", *staging_args]) == 0
    staged_files = read_files_recursively(tmp_path)
    assert 'ALFA; "A"' in run("run", *staging_args)
    assert read_files_recursively(tmp_path) == staged_files

    run("load", "--data-dir", awkward_dir)
    assert "BETA" in run("refresh", "--data-dir", awkward_dir, "--as-of", "2026-01-01")


def test_query_runs_on_landed_files_and_snapshot(run, tmp_path, capsys):
    data_dir_args = ("--data-dir", str(tmp_path / "data"))
    assert (
        main(
            [
                "land",
                "--folder",
                write_files(tmp_path / "in", INPUT_FILES),
                *data_dir_args,
            ]
        )
        == 0
    )
    run("load", *data_dir_args)
    run("admit", *data_dir_args)
    run("snapshot", *data_dir_args)
    assert main(["query", "attach_names", *data_dir_args]) == 0
    assert capsys.readouterr().out.count("ALFA") == 2


def test_query_is_listed_and_writes_full_result(spark, awkward_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "count_rows" in capsys.readouterr().out
    output_path = str(tmp_path / "result")
    assert (
        main(
            ["query", "count_rows", "--data-dir", awkward_dir, "--output", output_path]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 2


def test_report_fails_and_logs_missing_tables(spark, caplog):
    assert main(["report", "--database", "never_set_up"]) == 1
    assert "lacks: registry, ledger" in caplog.text
