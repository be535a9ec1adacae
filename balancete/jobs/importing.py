"""End-to-end pipelines that load uploaded or downloaded files into tables and run reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.jobs.acquisition import acquire_registry, acquire_statements
from balancete.jobs.database import file_totals, report, setup_database
from balancete.jobs.incidents import record_incidents, skipped_file_incidents
from balancete.jobs.loading import load_registry, load_statements
from balancete.schemas import MEDICAL_CLAIMS
from balancete.sources.delimited import (
    REGISTRY_LAYOUT,
    STATEMENT_LAYOUT,
    read_delimited,
)
from balancete.sources.folders import is_registry_file, is_statement_file, read_folder
from balancete.sources.listings import DEFAULT_SITE_LAYOUT, SiteLayout
from balancete.sources.warehouse import Warehouse


def import_registry_files(
    warehouse: Warehouse, files_df: DataFrame, fallback_encoding: str | None = None
) -> None:
    """Load registry files as one batch, ordered by ``file_path``, and record skipped files."""
    records_df, outcomes_df = read_delimited(
        files_df, REGISTRY_LAYOUT, fallback_encoding
    ).read_once()
    load_registry(warehouse, records_df)
    record_incidents(warehouse, skipped_file_incidents(outcomes_df, "source_file"))


def import_statement_files(
    warehouse: Warehouse, files_df: DataFrame, fallback_encoding: str | None = None
) -> DataFrame:
    """Load statement files, record file errors as incidents, and return each file's outcome."""
    records_df, outcomes_df = read_delimited(
        files_df, STATEMENT_LAYOUT, fallback_encoding
    ).read_once()
    load_statements(warehouse, records_df)
    record_incidents(warehouse, skipped_file_incidents(outcomes_df, "source_file"))
    return outcomes_df


def import_files(
    warehouse: Warehouse, files_df: DataFrame, fallback_encoding: str | None = None
) -> None:
    """Load an upload folder's registry files, then its statement files."""
    import_registry_files(
        warehouse, files_df.filter(is_registry_file()), fallback_encoding
    )
    import_statement_files(
        warehouse, files_df.filter(is_statement_file()), fallback_encoding
    )


def import_folder(
    warehouse: Warehouse, folder: str, fallback_encoding: str | None = None
) -> DataFrame:
    """Load a folder and return totals per statement file, computed from the target tables."""
    files_df = read_folder(warehouse.spark, folder)
    import_registry_files(
        warehouse, files_df.filter(is_registry_file()), fallback_encoding
    )
    statement_files_df = files_df.filter(is_statement_file())
    return file_totals(
        warehouse,
        import_statement_files(warehouse, statement_files_df, fallback_encoding),
    )


def import_and_report(
    warehouse: Warehouse,
    folder: str | DataFrame,
    as_of: date,
    category: str = MEDICAL_CLAIMS,
    fallback_encoding: str | None = None,
) -> DataFrame:
    """Import an upload folder, given as a path or a DataFrame of files, and return both reports."""
    files_df = (
        read_folder(warehouse.spark, folder) if isinstance(folder, str) else folder
    )
    import_files(warehouse, files_df, fallback_encoding)
    return report(warehouse, as_of, category)


def stage_import_and_report(
    warehouse: Warehouse,
    pages_df: DataFrame,
    downloads_df: DataFrame,
    staging_folder: str,
    as_of: date,
    category: str = MEDICAL_CLAIMS,
    site: SiteLayout = DEFAULT_SITE_LAYOUT,
) -> DataFrame:
    """Stage and import the fetched files for the previous two years, and return both reports.

    Only files staged by this run are loaded; other files in the staging folder are ignored.
    """
    statement_result = acquire_statements(
        pages_df, downloads_df, staging_folder, as_of, site
    )
    registry_result = acquire_registry(pages_df, downloads_df, staging_folder, site)
    setup_database(warehouse)
    record_incidents(
        warehouse, statement_result.incidents.unionByName(registry_result.incidents)
    )

    # Identify registry files by page URL, which determines precedence for duplicate keys.
    staged_df = registry_result.files.filter(F.col("outcome") == "staged")
    import_registry_files(
        warehouse, staged_df.withColumn("file_path", F.col("page_url"))
    )
    import_statement_files(
        warehouse, statement_result.files.filter(is_statement_file("file_name"))
    )
    return report(warehouse, as_of, category)
