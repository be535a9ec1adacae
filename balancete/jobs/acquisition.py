"""Download a run's statement and registry files from the source sites and stage them."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions.dates import years_before
from balancete.functions.paths import base_name
from balancete.jobs.incidents import to_incidents, log_incidents
from balancete.operators.aggregates import union_batches
from balancete.operators.joins import lookup_join
from balancete.schemas import DOWNLOADS, LISTING_PAGES
from balancete.scratch import materialize
from balancete.sources import listings, staging, web
from balancete.sources.datasets import write_table
from balancete.sources.listings import DEFAULT_SITE_LAYOUT, SiteLayout


@dataclass(frozen=True)
class StagingResult:
    """The staged files and any non-fatal incidents encountered while staging them."""

    files: DataFrame
    incidents: DataFrame


def fetch_sites(
    sites_df: DataFrame,
    data_dir: str,
    as_of: date,
    source: web.Source,
    site: SiteLayout = DEFAULT_SITE_LAYOUT,
) -> DataFrame:
    """Fetch each ``site_url``'s registry page, previous two years' pages, and linked files.

    Final responses, including HTTP errors, are written to the listing and download tables in a
    new data folder. Failed fetches are logged. Returns a row for every URL.
    """
    paths_df = sites_df.select(
        "site_url", F.explode(F.lit(site.page_paths(years_before(as_of))))
    )
    page_urls_df = paths_df.selectExpr(
        "trim(TRAILING '/' FROM site_url) || '/' || col AS url"
    )
    has_response = F.col("http_status").isNotNull()

    page_responses_df = materialize(source(page_urls_df.distinct()), "fetched")
    html = F.make_valid_utf8(F.col("body").cast("string"))
    pages_df = page_responses_df.filter(has_response).withColumns(
        {"page_url": F.col("url"), "html": html}
    )
    pages_df = write_table(pages_df, data_dir, LISTING_PAGES)

    archive_links_df = listings.list_linked_archives(pages_df, as_of, site).filter(
        "is_wanted"
    )
    registry_links_df = listings.extract_first_link(
        pages_df.filter(site.is_registry_page()), ".csv"
    )
    file_urls_df = (
        archive_links_df.select("file_url")
        .union(registry_links_df.select("file_url"))
        .toDF("url")
    )
    file_responses_df = materialize(source(file_urls_df.distinct()), "fetched")
    now_utc = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
    downloads_df = file_responses_df.filter(has_response).withColumnsRenamed(
        {"url": "file_url", "body": "file_bytes"}
    )
    write_table(downloads_df.withColumn("fetched_at", now_utc), data_dir, DOWNLOADS)

    is_fetched = F.col("outcome") == "fetched"
    digest = F.when(is_fetched, F.sha2(F.coalesce("body", F.lit(b"")), 256)).alias(
        "sha256"
    )
    fetch_results_df = union_batches(
        df.select(F.lit(kind).alias("kind"), "*", digest).drop("body")
        for kind, df in (("page", page_responses_df), ("file", file_responses_df))
    )
    log_incidents(
        to_incidents(fetch_results_df.filter(~is_fetched), "url", F.col("outcome"))
    )
    return fetch_results_df


def acquire_statements(
    pages_df: DataFrame,
    downloads_df: DataFrame,
    folder: str,
    as_of: date,
    site: SiteLayout = DEFAULT_SITE_LAYOUT,
) -> StagingResult:
    """Extract the archives linked for the two years before ``as_of`` into the staging folder.

    The archives themselves stay in ``downloads_df``; only their members are written.
    """
    year_pages_df = pages_df.filter(
        listings.is_in_previous_years(site.page_year(), as_of)
    )
    archive_urls_df = (
        listings.extract_links(year_pages_df, (".zip",)).select("file_url").distinct()
    )
    archive_urls_df = materialize(archive_urls_df, "wanted-archives")
    fetched_df = downloads_df.filter(listings.is_fetched())
    archives_df = lookup_join(fetched_df, archive_urls_df, ["file_url"], "left_semi")
    staged_df = materialize(
        staging.stage_members(archives_df, folder), "staged-members"
    )

    is_member = F.col("member_name").isNotNull()
    failed_pages_df = year_pages_df.filter(F.col("http_status") != 200)
    unfetched_df = archive_urls_df.join(fetched_df, "file_url", "left_anti")
    incident_dfs = [
        to_incidents(failed_pages_df, "page_url", F.lit("page_failed")),
        to_incidents(unfetched_df, "file_url", F.lit("not_fetched")),
        to_incidents(
            staged_df.filter(~is_member), "file_url", F.lit("damaged_archive")
        ),
    ]
    files_df = staged_df.filter(is_member).withColumn(
        "file_name", base_name(F.col("member_name"))
    )
    return StagingResult(files_df, union_batches(incident_dfs))


def acquire_registry(
    pages_df: DataFrame,
    downloads_df: DataFrame,
    folder: str,
    site: SiteLayout = DEFAULT_SITE_LAYOUT,
) -> StagingResult:
    """Stage the first CSV file linked from each registry page, with no fallback to later links.

    The result's ``files`` has a row per page, with an ``outcome`` of ``staged`` or a failure reason.
    """
    registry_pages_df = pages_df.filter(site.is_registry_page())
    links_df = materialize(
        listings.extract_first_link(registry_pages_df, ".csv"), "registry-links"
    )
    registry_downloads_df = lookup_join(
        downloads_df.filter(listings.is_fetched()), links_df, ["file_url"]
    )
    staged_df = materialize(
        staging.stage_registries(registry_downloads_df, folder), "staged-registries"
    )

    outcome = (
        F.when(F.col("http_status") != 200, "page_failed")
        .when(F.col("file_url").isNull(), "no_link")
        .when(F.col("location").isNull(), "not_fetched")
        .otherwise("staged")
    )
    files_df = (
        registry_pages_df.select("page_url", "http_status")
        .join(links_df, "page_url", "left")
        .join(staged_df, "page_url", "left")
        .withColumn("outcome", outcome)
        .drop("http_status")
    )
    failed_df = files_df.filter(F.col("outcome") != "staged")
    return StagingResult(
        files_df, to_incidents(failed_df, "page_url", F.col("outcome"))
    )
