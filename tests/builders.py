"""Builders for small test inputs. All insurers, amounts and URLs are synthetic."""

import io
import warnings
import zipfile
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from balancete.schemas import (
    MEDICAL_CLAIMS,
    REGISTRY_LINES,
    STAGED_FILES,
    STATEMENT_LINES,
    STORED_LEDGER,
    STORED_REGISTRY,
    Table,
)

HEADER = "DATA;REG_ANS;DESCRICAO;VL_SALDO_INICIAL;VL_SALDO_FINAL"
RAW_CLAIMS_DESCRIPTION = (
    "EVENTOS/ SINISTROS CONHECIDOS OU AVISADOS DE ASSISTÊNCIA A SAÚDE MÉDICO HOSPITALAR"
)
NORMALIZED_CLAIMS_DESCRIPTION = (
    "EVENTOS SINISTROS CONHECIDOS OU AVISADOS DE ASSISTENCIA A SAUDE MEDICO HOSPITALAR"
)
NOON = datetime(2025, 1, 20, 12)


def _to_arrow_table(rows, ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, rows, schema: Table | str) -> DataFrame:
    ddl = schema if isinstance(schema, str) else schema.ddl
    return spark.createDataFrame(_to_arrow_table(rows, ddl), StructType.fromDDL(ddl))


def write_data_folder(folder: Path, tables: list[tuple[Table, list]]) -> str:
    for table, rows in tables:
        pq.write_table(
            _to_arrow_table(rows, table.ddl), folder / f"{table.name}.parquet"
        )
    return str(folder)


def read_stored_rows(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def line(
    reg_ans="1",
    closing="10",
    opening="0",
    text=RAW_CLAIMS_DESCRIPTION,
    dated="01/10/2024",
    account="41",
    file="in/4T2024.csv",
    received=NOON,
) -> tuple:
    """Build a statement record without its record number, which `add_record_numbers` adds."""
    return (file, received, dated, reg_ans, account, text, opening, closing)


def add_record_numbers(lines) -> list[tuple]:
    return [
        (file, record_no, *fields) for record_no, (file, *fields) in enumerate(lines)
    ]


def statements(spark: SparkSession, *lines) -> DataFrame:
    return make_df(spark, add_record_numbers(lines), STATEMENT_LINES)


def entry(
    reg_ans=1, closing=10, opening=0, text=MEDICAL_CLAIMS, dated="2024-10-01"
) -> tuple:
    """Build a ledger row."""
    return (
        reg_ans,
        text,
        Decimal(closing),
        Decimal(opening),
        dated and date.fromisoformat(dated),
    )


def ledger(spark: SparkSession, *entries) -> DataFrame:
    return make_df(spark, entries, STORED_LEDGER)


def registry(spark: SparkSession, names: dict) -> DataFrame:
    return make_df(spark, names.items(), STORED_REGISTRY)


def make_registry_df(spark: SparkSession, *keys_and_names) -> DataFrame:
    rows = [
        (record_no, *pair, None, None, None)
        for record_no, pair in enumerate(keys_and_names)
    ]
    return make_df(spark, rows, REGISTRY_LINES)


def as_bytes(content: str | bytes) -> bytes:
    return content.encode() if isinstance(content, str) else content


def files(spark: SparkSession, contents: dict) -> DataFrame:
    rows = [(path, NOON, as_bytes(content)) for path, content in contents.items()]
    return make_df(spark, rows, STAGED_FILES)


def write_files(folder: Path, contents: dict) -> str:
    for path, content in contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(as_bytes(content))
    return str(folder)


def read_files_recursively(folder) -> dict[str, bytes]:
    folder = Path(str(folder).removeprefix("file:"))
    file_paths = (path for path in folder.rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in file_paths}


def archive(*members, compression=zipfile.ZIP_DEFLATED) -> bytes:
    """Build a ZIP archive from (name, content) pairs. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as zip_file:
        for name, content in members:
            zip_file.writestr(name, as_bytes(content))
    return buffer.getvalue()
