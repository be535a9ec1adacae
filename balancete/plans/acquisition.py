"""Queries over the listing pages of the publishing sites and the files fetched from them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.analytics import deliveries
from balancete.functions import paths
from balancete.jobs import acquisition, importing
from balancete.jobs.incidents import log_incidents, skipped_file_incidents
from balancete.plans.periods import DELIVERY_AS_OF
from balancete.schemas import (
    DOWNLOADS,
    LISTING_PAGES,
    MEDICAL_CLAIMS,
    PUBLISHING_SITES,
    RECORDED_RESPONSES,
)
from balancete.scratch import new_scratch_path
from balancete.sources import archives, listings, web
from balancete.sources.datasets import read_table, read_tables
from balancete.sources.warehouse import Warehouse


def fetch_sites(
    spark: SparkSession, data_dir: str, as_of: date = DELIVERY_AS_OF
) -> DataFrame:
    """Fetch the sites' pages and files from recorded responses, handling redirects and timeouts."""
    sites, responses = read_tables(
        spark, data_dir, PUBLISHING_SITES, RECORDED_RESPONSES
    )
    delivery_dir = new_scratch_path(spark, "delivery")
    return acquisition.fetch_sites(
        sites, delivery_dir, as_of, web.make_replay_source(responses)
    )


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract archive and CSV links from the fetched listing pages, in document order."""
    return listings.extract_links(read_table(spark, data_dir, LISTING_PAGES))


def first_link(spark: SparkSession, data_dir: str, suffix: str = ".csv") -> DataFrame:
    """Return the first CSV link on each page; on a registry page, this is the current registry."""
    return listings.extract_first_link(
        read_table(spark, data_dir, LISTING_PAGES), suffix
    )


def file_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each download's base name and the year and quarter parsed from it."""
    url = F.col("file_url")
    return read_table(spark, data_dir, DOWNLOADS).select(
        "file_url",
        paths.base_name(url).alias("file_name"),
        paths.file_year(url).alias("source_year"),
        paths.file_quarter(url).alias("source_quarter"),
    )


def previous_years(
    spark: SparkSession, data_dir: str, as_of: date = DELIVERY_AS_OF
) -> DataFrame:
    """Keep the downloads whose file name refers to one of the two previous calendar years."""
    return file_year(spark, data_dir).filter(
        listings.is_in_previous_years(F.col("source_year"), as_of)
    )


def archive_manifest(
    spark: SparkSession, data_dir: str, as_of: date = DELIVERY_AS_OF
) -> DataFrame:
    """List every linked archive with its period, and whether it is in scope and was fetched."""
    pages, downloads = read_tables(spark, data_dir, LISTING_PAGES, DOWNLOADS)
    return listings.build_archive_manifest(pages, downloads, as_of)


def check_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every fetched archive before loading, and detect duplicate archives."""
    return deliveries.check_archives(read_table(spark, data_dir, DOWNLOADS))


def expand_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read statement records directly from the archives, logging any skipped files."""
    records, outcomes = archives.expand_archives(
        read_table(spark, data_dir, DOWNLOADS)
    ).read_once()
    log_incidents(skipped_file_incidents(outcomes, "file_url", "member_name"))
    return records.drop("cd_conta")


def acquire_statements(
    spark: SparkSession, data_dir: str, as_of: date = DELIVERY_AS_OF
) -> DataFrame:
    """Extract the two previous years' archives into a staging directory and list the files."""
    pages, downloads = read_tables(spark, data_dir, LISTING_PAGES, DOWNLOADS)
    staging_dir = new_scratch_path(spark, "staging")
    staged = acquisition.acquire_statements(pages, downloads, staging_dir, as_of)
    log_incidents(staged.incidents)
    return staged.files.select(
        "file_url", "member_name", "file_name", "source_year", "n_bytes", "sha256"
    )


def acquire_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the first CSV file from each registry page and report any failures."""
    pages, downloads = read_tables(spark, data_dir, LISTING_PAGES, DOWNLOADS)
    staged = acquisition.acquire_registry(
        pages, downloads, new_scratch_path(spark, "staging")
    )
    return staged.files.select("page_url", "file_url", "outcome", "n_bytes", "sha256")


def listing_to_reports(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DELIVERY_AS_OF,
    category: str = MEDICAL_CLAIMS,
) -> DataFrame:
    """Run the end-to-end pipeline: stage files, load tables and build both top-ten reports."""
    pages, downloads = read_tables(spark, data_dir, LISTING_PAGES, DOWNLOADS)
    warehouse = Warehouse.scratch(spark)
    staging_dir = new_scratch_path(spark, "staging")
    return importing.stage_import_and_report(
        warehouse, pages, downloads, staging_dir, as_of, category
    )
