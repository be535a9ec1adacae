"""The data model: account categories, input table schemas and tables maintained by jobs."""

from dataclasses import dataclass, replace

from balancete.functions.numbers import AMOUNT_TYPE, TOTAL_TYPE

# Account descriptions for medical and hospital claims, and for premium income.
MEDICAL_CLAIMS = (
    "EVENTOS SINISTROS CONHECIDOS OU AVISADOS DE ASSISTÊNCIA A SAÚDE MEDICO HOSPITALAR"
)
PREMIUM_INCOME = "MENSALIDADES DOS PLANOS"

# File name that identifies a registry of active insurers in an upload folder.
REGISTRY_FILE_NAME = "Relatorio_Operadoras_Ativas.csv"

# Maximum length of a description or legal name, in characters.
MAX_TEXT_LENGTH = 255


@dataclass(frozen=True)
class Table:
    """A table definition: name, columns with their SQL types, and optional partition column.

    A write produces ``n_writers`` files per small partition; one is enough for tables with many
    partitions. If None, rows are written without repartitioning.
    """

    name: str
    columns: dict[str, str]
    partition: str | None = None
    n_writers: int | None = 4

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def plus(self, **columns: str) -> "Table":
        """Return a copy with additional columns, which a job adds on its first run."""
        return replace(self, columns=self.columns | columns)

    def as_arranged(self) -> "Table":
        """Return a copy that skips repartitioning on write, for already partitioned rows."""
        return replace(self, n_writers=None)


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


_SOURCE_SCHEMA = {"source_file": "string", "record_no": "bigint"}
_ACCOUNT_KEY_SCHEMA = {
    "reg_ans": "bigint",
    "quarter_start": "date",
    "cd_conta": "string",
}
_RAW_STATEMENT_SCHEMA = _string_columns(
    "data_ref", "reg_ans", "cd_conta", "descricao", "vl_saldo_inicial", "vl_saldo_final"
)
_INSURER_SCHEMA = {"registro_ans": "bigint", "razao_social": "string"}
_LEDGER_ROW_SCHEMA = {
    "reg_ans": "bigint",
    "descricao": "string",
    "vl_saldo_final": AMOUNT_TYPE,
    "vl_saldo_inicial": AMOUNT_TYPE,
    "data_ref": "date",
}

RECORD_ID = tuple(_SOURCE_SCHEMA)
FILING_ID = ("reg_ans", "quarter_start")
ACCOUNT_ID = tuple(_ACCOUNT_KEY_SCHEMA)
STATEMENT_FIELDS = tuple(_RAW_STATEMENT_SCHEMA)
LEDGER_VALUES = tuple(_LEDGER_ROW_SCHEMA)
BALANCE_COLUMNS = ("vl_saldo_inicial", "vl_saldo_final")

# Input tables in a data directory, each stored as one Parquet file or directory.

PUBLISHING_SITES = Table("publishing_sites", _string_columns("site_url", "site_name"))
RECORDED_RESPONSES = Table(
    "recorded_responses",
    {
        "request_url": "string",
        "try_no": "bigint",
        "http_status": "int",
        "location": "string",
        "body": "binary",
    },
)
LISTING_PAGES = Table(
    "listing_pages", {"page_url": "string", "http_status": "int", "html": "string"}
)
DOWNLOADS = Table(
    "downloads",
    {
        "file_url": "string",
        "http_status": "int",
        "fetched_at": "timestamp_ntz",
        "file_bytes": "binary",
    },
)
STAGED_FILES = Table(
    "staged_files",
    {"file_path": "string", "modified_at": "timestamp_ntz", "file_bytes": "binary"},
)
STATEMENT_LINES = Table(
    "statement_lines",
    _SOURCE_SCHEMA | {"received_at": "timestamp_ntz"} | _RAW_STATEMENT_SCHEMA,
)
REGISTRY_LINES = Table(
    "registry_lines",
    {"record_no": "bigint"}
    | _string_columns(
        "registro_ans", "razao_social", "nome_fantasia", "modalidade", "uf"
    ),
)
STORED_LEDGER = Table("stored_ledger", _LEDGER_ROW_SCHEMA)
STORED_REGISTRY = Table("stored_registry", _INSURER_SCHEMA)
DATA_TABLES = (
    PUBLISHING_SITES,
    RECORDED_RESPONSES,
    LISTING_PAGES,
    DOWNLOADS,
    STAGED_FILES,
    STATEMENT_LINES,
    REGISTRY_LINES,
    STORED_LEDGER,
    STORED_REGISTRY,
)

# The two core tables in every database, and their variants with job-specific columns.

REGISTRY = Table("registry", _INSURER_SCHEMA)
REGISTRY_WITH_LINEAGE = REGISTRY.plus(**_SOURCE_SCHEMA)
MERGED_REGISTRY = REGISTRY_WITH_LINEAGE.plus(
    previous_name="string", is_active="boolean", change_kind="string"
)

LEDGER = Table("ledger", _LEDGER_ROW_SCHEMA, partition="data_ref")
LEDGER_WITH_LINEAGE = LEDGER.plus(**_SOURCE_SCHEMA)
COMPACTED_LEDGER = LEDGER.plus(n_copies="bigint")

# Auxiliary tables maintained by jobs.

QUARANTINE = Table(
    "quarantine",
    _SOURCE_SCHEMA | {"reason": "string"} | _RAW_STATEMENT_SCHEMA,
    partition="reason",
)
REGISTRY_QUARANTINE = Table(
    "registry_quarantine",
    _SOURCE_SCHEMA | _string_columns("reason", "registro_ans", "razao_social"),
)
INCIDENTS = Table(
    "incidents", _string_columns("subject", "problem") | {"noticed_at": "timestamp"}
)
OVERVIEW = Table(
    "overview",
    {"table_name": "string", "n_rows": "bigint", "examples": "array<string>"},
)
FORECAST_ERRORS = Table(
    "forecast_errors",
    {"n_insurers": "bigint", "forecast_error": "double", "last_spend_error": "double"},
)
PEER_GROUPS = Table(
    "peer_groups",
    {"peer_group": "int", "n_insurers": "bigint", "mean_profile": "array<double>"},
)
CLASSIFIER_ACCURACY = Table(
    "classifier_accuracy", {"n_records": "bigint", "accuracy": "double"}
)
FILE_LOG = Table("file_log", _string_columns("source_file", "outcome"))
REJECTED_RECORDS = Table(
    "set_aside", _SOURCE_SCHEMA | _LEDGER_ROW_SCHEMA | _string_columns("reason")
)
HISTORY = Table(
    "history",
    _LEDGER_ROW_SCHEMA | _SOURCE_SCHEMA | _string_columns("ledger_file"),
    partition="data_ref",
)
LOADED_KEYS = Table(
    "loaded_keys",
    _SOURCE_SCHEMA | _LEDGER_ROW_SCHEMA | {"file_bucket": "int"},
    partition="file_bucket",
    n_writers=1,
)
BALANCES = Table(
    "balances",
    _ACCOUNT_KEY_SCHEMA
    | {
        "descricao": "string",
        "vl_saldo_inicial": AMOUNT_TYPE,
        "vl_saldo_final": AMOUNT_TYPE,
    }
    | {"received_at": "timestamp_ntz"}
    | _SOURCE_SCHEMA
    | _string_columns("shard"),
    partition="shard",
    n_writers=1,
)
INSURER_SKETCHES = Table(
    "insurer_sketches",
    {
        "category": "string",
        "quarter_start": "date",
        "n_rows": "bigint",
        "insurers": "binary",
    },
    partition="quarter_start",
)

# Tables maintained by streaming jobs.

RAW_STATEMENTS = Table(
    "raw_statements",
    _string_columns("file_url", "member_name")
    | {"fetched_at": "timestamp_ntz", "record_no": "bigint"}
    | _RAW_STATEMENT_SCHEMA,
)
DAILY_INGESTION_STATS = Table(
    "daily_intake",
    {"received_on": "date"}
    | dict.fromkeys(("n_records", "n_bad_key", "n_bad_amount", "n_bad_date"), "bigint"),
)
FILED_CLOSINGS = Table(
    "filed_closings",
    _ACCOUNT_KEY_SCHEMA
    | {"vl_saldo_final": AMOUNT_TYPE, "received_at": "timestamp_ntz"}
    | _SOURCE_SCHEMA
    | _string_columns("quarter_and_batch"),
    partition="quarter_and_batch",
    n_writers=1,
)
RESTATED_ACCOUNTS = Table(
    "restated_accounts",
    _ACCOUNT_KEY_SCHEMA
    | {"first_closing": AMOUNT_TYPE, "latest_closing": AMOUNT_TYPE}
    | {"latest_at": "timestamp_ntz", "n_records": "bigint"},
    partition="quarter_start",
)
TOP_SPENDERS = Table(
    "top_spenders",
    {"n_months": "int", "place": "int", "operadora": "string", "total": TOTAL_TYPE},
)
