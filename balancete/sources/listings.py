"""Extract links from the publishing sites' directory listings and select those a run needs."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.functions.dates import years_before
from balancete.functions.paths import base_name, file_quarter, file_year

_BARE_AMPERSAND = re.compile(r"&(?!#|\w+;|amp\b)")


@dataclass(frozen=True)
class SiteLayout:
    """A publishing site's folders: one for statements, with a page per year, and the registry."""

    statements: str = "contabeis"
    registry: str = "ativas"

    def page_paths(self, years: Iterable[int]) -> list[str]:
        """Return the page paths that a run needs, relative to the site's base URL."""
        return [f"{self.registry}/", *(f"{self.statements}/{year}/" for year in years)]

    def is_registry_page(self) -> Column:
        """Return a predicate matching the pages that list registry files."""
        return F.col("page_url").endswith(f"/{self.registry}/")

    def page_year(self) -> Column:
        """Return the year whose archives a page lists, or null for any other page."""
        pattern = rf"/{re.escape(self.statements)}/([0-9]{{4}})/\z"
        return F.nullif(F.regexp_extract("page_url", pattern, 1), F.lit("")).cast("int")


DEFAULT_SITE_LAYOUT = SiteLayout()


class _AnchorParser(HTMLParser):
    """Collects the ``href`` of each anchor outside comments and scripts."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.targets: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        href = next((value for name, value in attrs if name == "href"), None)
        if tag == "a" and href:
            self.targets.append(href)


def _extract_hrefs(html: str) -> list[str]:
    # Match browser parsing: "&notas" isn't "&not;", and an unknown "<![" section isn't an error.
    parser = _AnchorParser()
    parser.feed(_BARE_AMPERSAND.sub("&amp;", html).replace("<![", "<! ["))
    return parser.targets


def _extract_hrefs_batch(pages: pa.Array) -> pa.Array:
    hrefs = [_extract_hrefs(html or "") for html in pages.to_pylist()]
    return pa.array(hrefs, pa.list_(pa.string()))


def extract_links(
    pages: DataFrame, suffixes: tuple[str, ...] = (".zip", ".csv")
) -> DataFrame:
    """Extract links from pages with status 200, numbered in document order per page and suffix.

    Suffix matching is case-sensitive and duplicate links are kept. ``file_url`` is the page URL
    concatenated with the href, since directory listings use relative links.
    """
    hrefs = F.arrow_udf(_extract_hrefs_batch, "array<string>")("html")
    matching_hrefs = F.filter("targets", lambda href: href.endswith(F.col("suffix")))
    return (
        pages.filter(F.col("http_status") == 200)
        .select("page_url", hrefs.alias("targets"))
        .withColumn("suffix", F.explode(F.lit(list(suffixes))))
        .select(
            "page_url",
            "suffix",
            F.posexplode(matching_hrefs).alias("link_no", "target"),
        )
        .select(
            "page_url",
            "suffix",
            "link_no",
            F.concat("page_url", "target").alias("file_url"),
        )
    )


def extract_first_link(pages: DataFrame, suffix: str) -> DataFrame:
    """Return each page's first link with the suffix, omitting pages with no match."""
    links = extract_links(pages, (suffix,))
    return links.filter(F.col("link_no") == 0).select("page_url", "file_url")


def is_in_previous_years(year: Column, as_of: date, n_years: int = 2) -> Column:
    """Return a predicate for the ``n_years`` years before ``as_of.year``; false for a null year."""
    return year.isNotNull() & year.isin(*years_before(as_of, n_years))


def is_fetched() -> Column:
    """Return a predicate matching downloads with status 200 and a non-null body."""
    return (F.col("http_status") == 200) & F.col("file_bytes").isNotNull()


def list_linked_archives(
    pages: DataFrame, as_of: date, site: SiteLayout = DEFAULT_SITE_LAYOUT
) -> DataFrame:
    """List distinct linked archives with their period, flagging those on a target year's page."""
    url = F.col("file_url")
    return (
        extract_links(pages, (".zip",))
        .groupBy("file_url")
        .agg(
            F.bool_or(is_in_previous_years(site.page_year(), as_of)).alias("is_wanted")
        )
        .select(
            "file_url",
            base_name(url).alias("file_name"),
            file_year(url).alias("source_year"),
            file_quarter(url).alias("source_quarter"),
            "is_wanted",
        )
    )


def build_archive_manifest(
    pages: DataFrame,
    downloads: DataFrame,
    as_of: date,
    site: SiteLayout = DEFAULT_SITE_LAYOUT,
) -> DataFrame:
    """Return each linked archive's download outcome: ``missing``, ``failed`` or ``fetched``."""
    attempts = downloads.select(
        "file_url",
        F.when(is_fetched(), "fetched").otherwise("failed").alias("outcome"),
        F.when(is_fetched(), F.octet_length("file_bytes"))
        .cast("bigint")
        .alias("n_bytes"),
    )
    manifest = list_linked_archives(pages, as_of, site).join(
        attempts, "file_url", "left"
    )
    return manifest.fillna({"outcome": "missing"})
