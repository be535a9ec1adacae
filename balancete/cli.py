"""Load, maintain and report on the quarterly accounting statements of health insurers."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from balancete.jobs import (
    acquisition,
    database,
    importing,
    landing,
    maintenance,
    publishing,
    refreshing,
)
from balancete.jobs.incidents import log_incidents
from balancete.jobs.loading import (
    admit_late_insurers,
    load_registry,
    recover_grouped_amounts,
)
from balancete.jobs.resuming import load_pending_files
from balancete.plans.catalog import all_queries
from balancete.schemas import (
    DOWNLOADS,
    LISTING_PAGES,
    MEDICAL_CLAIMS,
    REGISTRY_LINES,
    STATEMENT_LINES,
)
from balancete.session import build_session
from balancete.sources import web
from balancete.sources.datasets import MissingTableError, read_table, read_tables
from balancete.sources.folders import is_registry_file, read_folder
from balancete.sources.jdbc import Database
from balancete.sources.listings import DEFAULT_SITE_LAYOUT, SiteLayout
from balancete.sources.warehouse import Warehouse
from balancete.streaming.batches import StreamConfig
from balancete.streaming.ingestion import watch_folder

log = logging.getLogger(__name__)


def _build_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.database, args.location)


def _build_relational_tables(
    spark: SparkSession, args: Namespace
) -> publishing.RelationalTables:
    properties = json.loads(Path(args.connection).read_text(encoding="utf-8"))
    target_db = Database(spark, properties.pop("url"), properties)
    return publishing.RelationalTables(
        target_db, args.registry_table, args.ledger_table
    )


def _build_site_layout(args: Namespace) -> SiteLayout:
    return SiteLayout(args.statements_page, args.registry_page)


def _setup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create the database and its two tables if they don't exist, and describe their columns."""
    warehouse = _build_warehouse(spark, args)
    database.setup_database(warehouse)
    return database.describe_columns(warehouse)


def _fetch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Download each site's pages and files for the previous two years into a new data folder."""
    sites_df = spark.createDataFrame(zip(args.site), "site_url string")
    return acquisition.fetch_sites(
        sites_df, args.data_dir, args.as_of, web.network(), _build_site_layout(args)
    )


def _stage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract the fetched statement and registry files into a folder and list their paths."""
    fetched_dfs = read_tables(spark, args.data_dir, LISTING_PAGES, DOWNLOADS)
    statement_result = acquisition.acquire_statements(
        *fetched_dfs, args.folder, args.as_of, _build_site_layout(args)
    )
    registry_result = acquisition.acquire_registry(
        *fetched_dfs, args.folder, _build_site_layout(args)
    )
    log_incidents(statement_result.incidents.unionByName(registry_result.incidents))
    staged_df = statement_result.files.unionByName(
        registry_result.files, allowMissingColumns=True
    )
    return staged_df.select("file_path", "file_url", "member_name").dropna(
        subset="file_path"
    )


def _import(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a folder of registry and statement files and run both top-ten reports."""
    return importing.import_and_report(
        _build_warehouse(spark, args),
        args.folder,
        args.as_of,
        args.category,
        args.fallback_encoding,
    )


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage the fetched files in a folder, load them and run both top-ten reports."""
    fetched_dfs = read_tables(spark, args.data_dir, LISTING_PAGES, DOWNLOADS)
    return importing.stage_import_and_report(
        _build_warehouse(spark, args),
        *fetched_dfs,
        args.folder,
        args.as_of,
        args.category,
        _build_site_layout(args),
    )


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Load a folder's registry files, then incrementally load new statement files."""
    warehouse = _build_warehouse(spark, args)
    stream_config = StreamConfig(args.progress, args.interval)
    registry_files_df = read_folder(spark, args.folder).filter(is_registry_file())
    importing.import_registry_files(
        warehouse, registry_files_df, args.fallback_encoding
    )
    watch_folder(warehouse, args.folder, stream_config, args.fallback_encoding)


def _land(spark: SparkSession, args: Namespace) -> None:
    """Write a folder's records as text to the raw tables in a data folder."""
    files_df = read_folder(spark, args.folder)
    landing.land_registry(files_df, args.data_dir, args.fallback_encoding)
    landing.land_statements(files_df, args.data_dir, args.fallback_encoding)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load a data folder's raw records, resuming any interrupted load."""
    warehouse = _build_warehouse(spark, args)
    raw_statements_df, raw_registry_df = read_tables(
        spark, args.data_dir, STATEMENT_LINES, REGISTRY_LINES
    )
    load_registry(warehouse, raw_registry_df)
    log.info("Loaded %d files", load_pending_files(warehouse, raw_statements_df))


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite stored filings from a data folder's raw tables and run both top-ten reports."""
    raw_dfs = read_tables(spark, args.data_dir, STATEMENT_LINES, REGISTRY_LINES)
    return refreshing.run_yearly_refresh(
        _build_warehouse(spark, args), *raw_dfs, args.as_of, args.category
    )


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the top-ten reports for the last quarter and the last year."""
    return database.report(_build_warehouse(spark, args), args.as_of, args.category)


def _repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reprocess records quarantined only because their amounts have thousands separators."""
    return recover_grouped_amounts(_build_warehouse(spark, args))


def _admit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Insert late-arriving insurers from a data folder and reprocess their quarantined records."""
    raw_registry_df = read_table(spark, args.data_dir, REGISTRY_LINES)
    return admit_late_insurers(_build_warehouse(spark, args), raw_registry_df)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate and rewrite the ledger."""
    maintenance.compact_ledger(_build_warehouse(spark, args))


def _purge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete the ledger rows of insurers that aren't active in the registry."""
    warehouse = _build_warehouse(spark, args)
    _, active_insurers_df = database.reporting_tables(warehouse)
    return maintenance.purge_inactive(warehouse, active_insurers_df)


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Archive ledger rows from before the previous two years to the history table."""
    archived_quarters = maintenance.expire_old_years(
        _build_warehouse(spark, args), args.as_of
    )
    log.info("Moved %d quarters to history", len(archived_quarters))


def _superseded(spark: SparkSession, args: Namespace) -> DataFrame:
    """List stale data files left in the database folder by overwrites."""
    return _build_warehouse(spark, args).superseded_files()


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export a category's totals per name and date as CSV files."""
    reporting_dfs = database.reporting_tables(_build_warehouse(spark, args))
    log.info(
        "Wrote %s",
        publishing.export_category_totals(*reporting_dfs, args.folder, args.category),
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Append the registry and the ledger to a relational database."""
    reporting_dfs = database.reporting_tables(_build_warehouse(spark, args))
    publishing.publish_to_database(
        _build_relational_tables(spark, args), *reporting_dfs
    )


def _load_relational(spark: SparkSession, args: Namespace) -> None:
    """Load a data folder's records into relational tables, quarantining rejects in --database."""
    raw_dfs = read_tables(spark, args.data_dir, STATEMENT_LINES, REGISTRY_LINES)
    publishing.load_into_database(
        _build_relational_tables(spark, args), *raw_dfs, _build_warehouse(spark, args)
    )


def _report_relational(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the top-ten reports for the last quarter and the last year on relational tables."""
    return publishing.report_from_database(
        _build_relational_tables(spark, args), args.as_of, args.category
    )


def _snapshot(spark: SparkSession, args: Namespace) -> None:
    """Snapshot the ledger and active insurers to a data folder for the predefined queries."""
    landing.snapshot(_build_warehouse(spark, args), args.data_dir)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a data folder."""
    return all_queries()[args.name](spark, args.data_dir)


_OPTIONS = {
    "name": dict(
        choices=list(all_queries()), metavar="NAME", help="a name that 'list' shows"
    ),
    "--database": dict(required=True, help="name of the database in Spark's catalog"),
    "--location": dict(help="folder for the database's files, used when it is created"),
    "--data-dir": dict(
        required=True, help="data folder with tables named NAME.parquet"
    ),
    "--folder": dict(required=True, help="folder of CSV files"),
    "--as-of": dict(
        type=date.fromisoformat, default=date.today(), help="date (default: today)"
    ),
    "--category": dict(
        default=MEDICAL_CLAIMS, help="description (default: medical claims)"
    ),
    "--fallback-encoding": dict(
        help="read files that aren't UTF-8 as this, such as ISO-8859-1"
    ),
    "--site": dict(
        required=True, action="append", help="address of a site; may be repeated"
    ),
    "--statements-page": dict(
        default=DEFAULT_SITE_LAYOUT.statements, help="a site's folder of years"
    ),
    "--registry-page": dict(
        default=DEFAULT_SITE_LAYOUT.registry, help="a site's registry folder"
    ),
    "--progress": dict(
        required=True, help="shared folder that remembers what was loaded"
    ),
    "--interval": dict(
        type=int, help="keep running, and look for files every so many seconds"
    ),
    "--connection": dict(
        required=True, help="JSON file with the JDBC url, user and password"
    ),
    "--registry-table": dict(
        default="registry", help="name of the relational registry"
    ),
    "--ledger-table": dict(default="ledger", help="name of the relational ledger"),
    "--rows": dict(
        type=int, default=50, help="rows to show on the screen (default: 50)"
    ),
    "--output": dict(
        help="write the whole result to this new Parquet folder, not the screen"
    ),
}
_DATABASE = ("--database", "--location")
_SITE = ("--statements-page", "--registry-page")
_RELATIONAL = ("--connection", "--registry-table", "--ledger-table")
_RESULT = ("--output", "--rows")
_REPORT = ("--as-of", "--category", *_RESULT)

_COMMANDS = {
    "setup": (_setup, *_DATABASE, *_RESULT),
    "fetch": (_fetch, "--site", *_SITE, "--data-dir", "--as-of", *_RESULT),
    "stage": (_stage, "--data-dir", *_SITE, "--folder", "--as-of", *_RESULT),
    "import": (_import, "--folder", "--fallback-encoding", *_DATABASE, *_REPORT),
    "run": (_run, "--data-dir", *_SITE, "--folder", *_DATABASE, *_REPORT),
    "watch": (
        _watch,
        "--folder",
        "--fallback-encoding",
        *_DATABASE,
        "--progress",
        "--interval",
    ),
    "land": (_land, "--folder", "--fallback-encoding", "--data-dir"),
    "load": (_load, "--data-dir", *_DATABASE),
    "refresh": (_refresh, "--data-dir", *_DATABASE, *_REPORT),
    "report": (_report, *_DATABASE, *_REPORT),
    "repair": (_repair, *_DATABASE, *_RESULT),
    "admit": (_admit, "--data-dir", *_DATABASE, *_RESULT),
    "compact": (_compact, *_DATABASE),
    "purge": (_purge, *_DATABASE, *_RESULT),
    "expire": (_expire, *_DATABASE, "--as-of"),
    "superseded": (_superseded, *_DATABASE, *_RESULT),
    "export": (_export, *_DATABASE, "--category", "--folder"),
    "publish": (_publish, *_DATABASE, *_RELATIONAL),
    "load-relational": (_load_relational, "--data-dir", *_RELATIONAL, *_DATABASE),
    "report-relational": (_report_relational, *_RELATIONAL, *_REPORT),
    "snapshot": (_snapshot, *_DATABASE, "--data-dir"),
    "query": (_query, "name", "--data-dir", *_RESULT),
}


def _docstring_summary(func: Callable) -> str:
    return func.__doc__.splitlines()[0]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="balancete", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, (handler, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(handler),
            description=_docstring_summary(handler),
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:30}{_docstring_summary(query)}"
                for name, query in all_queries().items()
            )
        )
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("balancete").setLevel(logging.INFO)
    # Use the Hive metastore instead of the in-memory catalog so tables persist across runs.
    spark = build_session(
        {"spark.sql.catalogImplementation": "hive"} if "database" in args else {}
    )
    try:
        result_df = args.handler(spark, args)
    except (MissingTableError, FileNotFoundError) as exc:
        log.error("%s", exc)
        return 1
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        sort_cols = [
            name for name in ("n_months", "place") if name in result_df.columns
        ]
        (result_df.orderBy(*sort_cols) if sort_cols else result_df).show(
            args.rows, truncate=False
        )
    return 0
