"""Tests that queries over pages, archives and files match a pure-Python reference."""

import hashlib
import re
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from balancete.plans import acquisition, streams, uploads
from balancete.schemas import DOWNLOADS, LISTING_PAGES, REGISTRY_FILE_NAME, STAGED_FILES
from tests import brute_force
from tests.builders import NORMALIZED_CLAIMS_DESCRIPTION, read_stored_rows
from tests.helpers import assert_same_rows

WANTED_PAGES = ("/contabeis/2024/", "/contabeis/2025/")


@pytest.fixture
def pages(data_dir):
    return sorted(
        read_stored_rows(data_dir, LISTING_PAGES), key=lambda page: page["page_url"]
    )


@pytest.fixture
def downloads(data_dir):
    return {row["file_url"]: row for row in read_stored_rows(data_dir, DOWNLOADS)}


@pytest.fixture
def answered(downloads):
    return {
        url: row["file_bytes"]
        for url, row in downloads.items()
        if row["http_status"] == 200
    }


@pytest.fixture
def archives(answered):
    return {url: content for url, content in answered.items() if url.endswith(".zip")}


@pytest.fixture
def members(archives):
    members_by_url = {
        url: brute_force.unzip(content) or {} for url, content in archives.items()
    }
    return [
        (url, *member)
        for url, zip_members in members_by_url.items()
        for member in zip_members.items()
    ]


@pytest.fixture
def wanted(pages):
    year_pages = [page for page in pages if page["page_url"].endswith(WANTED_PAGES)]
    return {url for page in year_pages for url in brute_force.links(page, ".zip")}


@pytest.fixture
def registry_pages(pages, answered):
    """Return each registry page with its first CSV link and that file's bytes."""
    matching_pages = [page for page in pages if page["page_url"].endswith("/ativas/")]
    urls = [
        next(iter(brute_force.links(page, ".csv")), None) for page in matching_pages
    ]
    return [(page, url, answered.get(url)) for page, url in zip(matching_pages, urls)]


@pytest.fixture
def folder(data_dir):
    staged_files = read_stored_rows(data_dir, STAGED_FILES)
    return dict(sorted((row["file_path"], row["file_bytes"]) for row in staged_files))


@pytest.fixture
def statement_files(folder):
    return {
        path: content
        for path, content in folder.items()
        if brute_force.is_statement_file(path)
    }


@pytest.fixture
def uploaded_names(folder):
    registry_paths = [
        path for path in folder if path.split("/")[-1] == REGISTRY_FILE_NAME
    ]
    return brute_force.load_registry(folder[path] for path in registry_paths)


@pytest.fixture
def landed(data_dir, statement_files):
    """Return statement records with their file's arrival time and account code, if present."""
    arrival_times = {
        row["file_path"]: row["modified_at"]
        for row in read_stored_rows(data_dir, STAGED_FILES)
    }
    records = []
    for path, content in statement_files.items():
        account_codes = dict(
            brute_force.read_numbered_records(content, names=["CD_CONTA"])
        )
        for record_no, raw_date, raw_key, *rest in brute_force.read_numbered_records(
            content
        ):
            records.append(
                (
                    path,
                    record_no,
                    arrival_times[path],
                    raw_date,
                    raw_key,
                    account_codes.get(record_no),
                    *rest,
                )
            )
    return records


def _parse_period(url):
    match = re.match(r"([1-4])T([0-9]{4})\.", url.split("/")[-1])
    return (int(match[2]), int(match[1])) if match else (None, None)


def _compute_size_and_checksum(content):
    return (
        (None, None)
        if content is None
        else (len(content), hashlib.sha256(content).hexdigest())
    )


def _find_duplicate_original(name, contents):
    original = min(
        other for other, content in contents.items() if content == contents[name]
    )
    return None if original == name or contents[name] is None else original


def test_extract_links(spark, data_dir, pages):
    expected = [
        (page["page_url"], suffix, *link)
        for page in pages
        for suffix in (".zip", ".csv")
        for link in enumerate(brute_force.links(page, suffix))
    ]
    assert_same_rows(acquisition.extract_links(spark, data_dir), expected)


def test_first_link(spark, data_dir, pages):
    links_by_page = {
        page["page_url"]: brute_force.links(page, ".csv") for page in pages
    }
    expected = [(url, links[0]) for url, links in links_by_page.items() if links]
    assert_same_rows(acquisition.first_link(spark, data_dir), expected)


def test_archive_manifest(spark, data_dir, pages, downloads, answered, wanted):
    expected = []
    for url in {url for page in pages for url in brute_force.links(page, ".zip")}:
        n_bytes = _compute_size_and_checksum(answered.get(url))[0]
        outcome = (
            "missing"
            if url not in downloads
            else "failed" if n_bytes is None else "fetched"
        )
        expected.append(
            (
                url,
                url.split("/")[-1],
                *_parse_period(url),
                url in wanted,
                outcome,
                n_bytes,
            )
        )
    assert_same_rows(acquisition.archive_manifest(spark, data_dir), expected)


def test_check_archives(spark, data_dir, archives):
    expected = []
    for url, content in archives.items():
        if (zip_members := brute_force.unzip(content)) is None:
            check_result = ("damaged", None, None)
        else:
            check_result = (
                "ok" if zip_members else "empty",
                len(zip_members),
                sum(map(len, zip_members.values())),
            )
        expected.append((url, *check_result, _find_duplicate_original(url, archives)))
    assert_same_rows(acquisition.check_archives(spark, data_dir), expected)


def test_expand_archives(spark, data_dir, members, caplog):
    expected = [
        (url, name, *record)
        for url, name, content in members
        if name.endswith(".csv")
        for record in brute_force.read_numbered_records(content)
    ]
    assert_same_rows(acquisition.expand_archives(spark, data_dir), expected)
    assert "damaged_archive" in caplog.text


def test_stream_expand_archives(spark, data_dir, downloads, members):
    expected = []
    for url, name, content in members:
        records = brute_force.read_file(content)[1] if name.endswith(".csv") else []
        insurer_keys = {record[1] for record in records} - {None}
        if records:
            expected.append(
                (
                    url,
                    name,
                    downloads[url]["fetched_at"],
                    len(records),
                    len(insurer_keys),
                )
            )
    assert_same_rows(streams.stream_expand_archives(spark, data_dir), expected)


def test_acquire_statements(spark, data_dir, members, wanted):
    expected = [
        (
            url,
            name,
            name.split("/")[-1],
            _parse_period(url)[0],
            *_compute_size_and_checksum(content),
        )
        for url, name, content in members
        if url in wanted
    ]
    assert_same_rows(acquisition.acquire_statements(spark, data_dir), expected)


def test_acquire_registry(spark, data_dir, registry_pages):
    expected = []
    for page, url, content in registry_pages:
        if page["http_status"] != 200:
            outcome = "page_failed"
        else:
            outcome = (
                "no_link"
                if url is None
                else "not_fetched" if content is None else "staged"
            )
        expected.append(
            (page["page_url"], url, outcome, *_compute_size_and_checksum(content))
        )
    assert_same_rows(acquisition.acquire_registry(spark, data_dir), expected)


def test_listing_to_reports(spark, data_dir, members, wanted, registry_pages):
    insurer_names = brute_force.load_registry(
        content for *_, content in registry_pages if content
    )
    contents = [
        content
        for url, name, content in members
        if url in wanted and brute_force.is_statement_file(name)
    ]
    expected = brute_force.compute_top_spender_reports(contents, insurer_names)
    assert expected
    assert_same_rows(acquisition.listing_to_reports(spark, data_dir), expected)


def test_read_delimited(spark, data_dir, statement_files, caplog):
    expected = [
        (path, *record)
        for path, content in statement_files.items()
        for record in brute_force.read_numbered_records(content)
    ]
    assert_same_rows(uploads.read_delimited(spark, data_dir), expected)
    assert all(
        problem in caplog.text
        for problem in ("not_utf8", "no_header", "missing_column")
    )


def test_read_latin1_files(spark, data_dir, statement_files):
    expected = [
        (path, *record)
        for path, content in statement_files.items()
        if brute_force.read_file(content)[0] == "not_utf8"
        for record in brute_force.read_numbered_records(content, encoding="latin-1")
    ]
    assert expected
    assert_same_rows(uploads.read_latin1_files(spark, data_dir), expected)


def test_union_batches(spark, data_dir):
    uploaded_df = uploads.read_delimited(spark, data_dir)
    statements_df = spark.read.parquet(f"{data_dir}/statement_lines.parquet").select(
        uploaded_df.columns
    )
    expected = uploaded_df.collect() + statements_df.collect()
    assert_same_rows(uploads.union_batches(spark, data_dir), expected)


def test_check_staged_files(spark, data_dir, statement_files):
    expected = []
    for path, content in statement_files.items():
        outcome = brute_force.read_file(content)[0]
        details = (None, None, None)
        if outcome in ("ok", "missing_column"):
            header, *records = brute_force.split_records(content.decode("utf-8-sig"))
            missing_columns = sorted(set(brute_force.STATEMENT_HEADER) - set(header))
            details = (";".join(header), ";".join(missing_columns), len(records))
        expected.append(
            (path, outcome, *details, _find_duplicate_original(path, statement_files))
        )
    assert_same_rows(uploads.check_staged_files(spark, data_dir), expected)


def test_import_folder(spark, data_dir, statement_files, uploaded_names):
    expected = [
        (path, *row)
        for path, content in statement_files.items()
        for row in brute_force.load_file(content, uploaded_names)
    ]
    assert_same_rows(uploads.import_folder(spark, data_dir), expected)


def test_import_and_report(spark, data_dir, statement_files, uploaded_names):
    expected = brute_force.compute_top_spender_reports(
        statement_files.values(), uploaded_names
    )
    assert expected
    assert_same_rows(uploads.import_and_report(spark, data_dir), expected)


def test_stream_import_folder(spark, data_dir, statement_files, uploaded_names):
    expected = []
    for path, content in statement_files.items():
        outcome, records = brute_force.read_file(content)
        loaded_rows = brute_force.load_file(content, uploaded_names)
        total = sum((row[3] for row in loaded_rows), Decimal(0))
        outcome = "loaded" if outcome == "ok" else "skipped"
        expected.append(
            (path, outcome, len(loaded_rows), len(records) - len(loaded_rows), total)
        )
    assert_same_rows(streams.stream_import_folder(spark, data_dir), expected)


def test_land_statements(spark, data_dir, landed):
    assert_same_rows(uploads.land_statements(spark, data_dir), landed)


def test_refresh_from_folder(spark, data_dir, landed, uploaded_names):
    filing_versions = defaultdict(dict)
    for path, _, received_at, *fields in sorted(
        landed, key=lambda record: (record[2], *record[:2])
    ):
        raw_date, raw_key, code, description, opening, closing = fields
        day = brute_force.day(raw_date)
        insurer = brute_force.key(raw_key)
        code = (code or "").strip(" ")
        amounts = brute_force.amount(opening), brute_force.amount(closing)
        description = brute_force.clean_text(description or "")
        if (
            day
            and insurer in uploaded_names
            and len(description) <= 255
            and None not in amounts
        ):
            filing_key, line_key = (insurer, day.year, (day.month - 1) // 3), code or (
                day,
                description,
                amounts,
            )
            filing_versions[filing_key, received_at, path][line_key] = (
                insurer,
                day,
                description,
                amounts[1],
                bool(code),
            )

    # Apply files in arrival order, so each one replaces the rows it restates.
    current_filings = defaultdict(dict)
    for (filing_key, *_), lines in filing_versions.items():
        incoming_keys = {
            (description.upper(), has_code)
            for _, _, description, _, has_code in lines.values()
        }
        has_uncoded_lines = not all(has_code for _, has_code in incoming_keys)
        current_filings[filing_key] = {
            line_key: row
            for line_key, row in current_filings[filing_key].items()
            if (row[2].upper(), not row[4]) not in incoming_keys
            and (row[4] or not has_uncoded_lines)
        } | lines
    latest_rows = [
        row[:4] for lines in current_filings.values() for row in lines.values()
    ]

    expected = []
    for n_months, start_date in ((3, date(2025, 10, 1)), (12, date(2025, 1, 1))):
        groups = defaultdict(list)
        for insurer, day, description, closing in latest_rows:
            if (
                description.upper() == NORMALIZED_CLAIMS_DESCRIPTION
                and start_date <= day
                and day.year == 2025
            ):
                name = uploaded_names[insurer]
                groups[brute_force.fold(name)].append((name is None, name, closing))
        totals = [
            (-sum(row[2] for row in group), *min(group)[:2])
            for group in groups.values()
        ]
        for rank, (negated_total, _, name) in enumerate(sorted(totals)[:10], start=1):
            expected.append((n_months, rank, name, -negated_total))
    assert expected
    assert_same_rows(uploads.refresh_from_folder(spark, data_dir), expected)
