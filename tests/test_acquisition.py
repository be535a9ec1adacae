"""Tests for fetching from a mock site and staging the downloaded files on disk."""

import io
import json
from datetime import date
from hashlib import sha256
from urllib.error import HTTPError, URLError
from urllib.request import OpenerDirector
from urllib.response import addinfourl

import pytest

from balancete.jobs.acquisition import acquire_registry, acquire_statements, fetch_sites
from balancete.jobs.importing import stage_import_and_report
from balancete.plans import acquisition
from balancete.schemas import (
    DOWNLOADS,
    INCIDENTS,
    LISTING_PAGES,
    PUBLISHING_SITES,
    RECORDED_RESPONSES,
    REGISTRY_FILE_NAME,
)
from balancete.sources import web
from balancete.sources.datasets import read_tables
from balancete.sources.listings import SiteLayout
from balancete.sources.staging import ORIGIN_METADATA_FILE, stage_members
from tests import brute_force
from tests.awkward import ARCHIVES, SITE
from tests.builders import (
    RAW_CLAIMS_DESCRIPTION,
    HEADER,
    archive,
    read_files_recursively,
    make_df,
    read_stored_rows,
)
from tests.helpers import rows

AS_OF = date(2026, 1, 1)


@pytest.fixture
def fetched(spark, awkward_dir):
    return read_tables(spark, awkward_dir, LISTING_PAGES, DOWNLOADS)


def test_archive_members_are_staged_unmodified_by_year(fetched, tmp_path):
    staging_dir = tmp_path / "deep" / "stag ing"
    staged_files = acquire_statements(*fetched, str(staging_dir), AS_OF).files.collect()
    files_on_disk = read_files_recursively(staging_dir)

    metadata_paths = [
        path for path in files_on_disk if path.endswith(ORIGIN_METADATA_FILE)
    ]
    assert (
        len(read_files_recursively(tmp_path))
        == len(files_on_disk)
        == len(staged_files) + len(metadata_paths)
    )
    for file in staged_files:
        members = brute_force.unzip(
            ARCHIVES[file.file_url.removeprefix(f"{SITE}contabeis/")]
        )
        assert files_on_disk[file.file_path] == members[file.member_name]
        assert file.file_path.startswith(f"{file.source_year or 'unknown_year'}/")

    acquire_statements(*fetched, str(staging_dir), AS_OF)
    assert read_files_recursively(staging_dir) == files_on_disk


def test_origin_metadata_preserves_original_member_name(spark, tmp_path):
    member_name = f"in/_{'ç' * 300}.csv"
    downloads = [("u/1T2025.zip", archive((member_name, "x")))]
    archives_df = make_df(spark, downloads, "file_url string, file_bytes binary")
    [staged_file] = stage_members(archives_df, str(tmp_path)).collect()
    metadata_path = (tmp_path / staged_file.file_path).with_name(ORIGIN_METADATA_FILE)
    assert json.loads(metadata_path.read_text()) == {
        "file_url": "u/1T2025.zip",
        "member_name": member_name,
    }


def test_failed_pages_downloads_and_archives_are_reported(fetched, tmp_path):
    assert rows(acquire_statements(*fetched, str(tmp_path), AS_OF).incidents) == [
        (f"{SITE}contabeis/2024/2T2024.zip", "not_fetched"),
        (f"{SITE}contabeis/2024/404.zip", "not_fetched"),
        (f"{SITE}contabeis/2024/gone.zip", "not_fetched"),
        (f"{SITE}contabeis/2025/2T2025.zip", "damaged_archive"),
        (f"{SITE}contabeis/2025/3T2025.zip", "damaged_archive"),
        ("https://data.example/four/contabeis/2025/", "page_failed"),
    ]


def test_each_registry_is_staged_in_its_own_directory_with_fixed_file_name(
    fetched, tmp_path
):
    acquire_registry(*fetched, str(tmp_path))
    files_on_disk = read_files_recursively(tmp_path)
    assert [path.split("/")[-1] for path in files_on_disk] == [REGISTRY_FILE_NAME] * 2

    acquire_registry(*fetched, str(tmp_path))
    assert read_files_recursively(tmp_path) == files_on_disk


def test_fetch_and_report_with_custom_site_layout(spark, warehouse, tmp_path):
    statement_csv = f"{HEADER}\n01/10/2025;1;{RAW_CLAIMS_DESCRIPTION};0;1234,5"
    responses = {
        "https://data.example/active/": b"<a href=now.csv><a href=old.csv>",
        "https://data.example/active/now.csv": b"Registro_ANS;Razao_Social\n1;ALFA",
        "https://data.example/books/2025/": "ç<a href=4T2025.zip><a href=x.pdf>".encode(
            "latin-1"
        ),
        "https://data.example/books/2025/4T2025.zip": archive(
            ("4T2025.csv", statement_csv)
        ),
    }
    site_layout = SiteLayout("books", "active")
    data_dir = str(tmp_path / "data")

    def mock_request(url, _):
        return (
            web.Response(200, body=responses[url])
            if url in responses
            else web.Response(404)
        )

    sites_df = make_df(spark, [("https://data.example", None)], PUBLISHING_SITES)
    fetch_sites(sites_df, data_dir, AS_OF, web.network(2, mock_request), site_layout)
    pages_df, downloads_df = read_tables(spark, data_dir, LISTING_PAGES, DOWNLOADS)
    report_df = stage_import_and_report(
        warehouse, pages_df, downloads_df, f"{tmp_path}/files", AS_OF, site=site_layout
    )

    assert downloads_df.count() == 2
    assert rows(report_df.select("operadora", "despesas")) == [("ALFA", "1.234,50")] * 2
    incidents_df = warehouse.read(INCIDENTS).select("subject", "problem")
    assert rows(incidents_df) == [("https://data.example/books/2024/", "page_failed")]


def test_redirects_and_timeouts(spark, awkward_dir, tmp_path, caplog):
    sites_df, responses_df = read_tables(
        spark, awkward_dir, PUBLISHING_SITES, RECORDED_RESPONSES
    )
    fetches_df = fetch_sites(
        sites_df, str(tmp_path), AS_OF, web.make_replay_source(responses_df)
    )
    columns = ["substring_index(url, '/', -1)", "outcome", "n_tries", "http_status"]
    assert rows(fetches_df.filter("kind = 'file'").selectExpr(columns)) == [
        ("30.zip", "fetched", 1, 200),
        ("31.zip", "too_many_redirects", 1, None),
        ("absent.zip", "timeout", 3, None),
        ("blank.zip", "failed", 1, 302),
        ("empty.zip", "fetched", 1, 200),
        ("late.zip", "fetched", 3, 200),
        ("loop.zip", "too_many_redirects", 2, None),
        ("lost.zip", "timeout", 3, None),
    ]
    pages_df, downloads_df = read_tables(spark, str(tmp_path), LISTING_PAGES, DOWNLOADS)
    assert rows(pages_df.drop("html")) == [
        (f"{SITE}ativas/", 503),
        (f"{SITE}contabeis/2025/", 200),
    ]
    bodies = [body for _, body in rows(downloads_df.select("file_url", "file_bytes"))]
    assert bodies == [b"arrived", None, None, b"part of a body"]
    assert "timeout: 6 passed over" in caplog.text


def test_replayed_fetches_match_sequential_requests(spark, data_dir):
    responses = sorted(
        read_stored_rows(data_dir, RECORDED_RESPONSES), key=lambda row: -row["try_no"]
    )

    def replay_request(url, attempt):
        for row in responses:
            if row["request_url"] == url and row["try_no"] <= attempt:
                return row["http_status"] and web.Response(*list(row.values())[2:])

    def build_expected_row(kind, url):
        result = web.fetch(url, replay_request)
        digest = (
            sha256(result["body"] or b"").hexdigest()
            if result["outcome"] == "fetched"
            else None
        )
        values = map(result.get, ["outcome", "n_tries", "final_url", "http_status"])
        return kind, url, *values, digest

    expected = set()
    for site in read_stored_rows(data_dir, PUBLISHING_SITES):
        for path in ("ativas/", "contabeis/2024/", "contabeis/2025/"):
            result = web.fetch(url := site["site_url"] + path, replay_request)
            html = (result.get("body") or b"").decode(errors="replace")
            page = {
                "page_url": url,
                "http_status": result.get("http_status"),
                "html": html,
            }
            suffix, max_links = (".csv", 1) if path == "ativas/" else (".zip", None)
            links = brute_force.links(page, suffix)[:max_links]
            expected |= {
                build_expected_row("page", url),
                *(build_expected_row("file", link) for link in links),
            }
    assert rows(acquisition.fetch_sites(spark, data_dir)) == rows(expected)


@pytest.mark.parametrize(
    ("answers", "expected"),
    [
        ([302, None, 200], ("fetched", 2, b"body")),
        ([404], ("failed", 1, None)),
        ([None, 503], ("failed", 2, None)),
        ([None, None, None], ("timeout", 3, None)),
    ],
)
def test_http_fetch_retries_only_on_timeout(monkeypatch, answers, expected):
    pending_statuses = list(answers)

    def mock_open(_, url, data, timeout):
        assert url == "https://data.example/a%20b&c.zip"
        status = pending_statuses.pop(0)
        if status != 200:
            raise (
                HTTPError(url, status, "", {"Location": url}, None)
                if status
                else URLError("")
            )
        return addinfourl(io.BytesIO(b"body"), None, url, status)

    monkeypatch.setattr(OpenerDirector, "open", mock_open)
    monkeypatch.setattr(web, "sleep", lambda seconds: None)
    result = web.fetch("https://data.example/a b&c.zip", web.http_request)
    assert (result["outcome"], result["n_tries"], result.get("body")) == expected
    assert not pending_statuses


def test_http_request_rejects_file_urls():
    assert web.http_request(f"file://{__file__}", 1) is None
