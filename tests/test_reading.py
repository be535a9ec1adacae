"""Tests for reading delimited files from tables, folders and archives, and extracting HTML links."""

import io
import random
import tracemalloc
from functools import partial
from unittest.mock import patch
from zipfile import ZipFile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from balancete.analytics.deliveries import check_staged_files
from balancete.plans import uploads
from balancete.schemas import DOWNLOADS, LISTING_PAGES, STAGED_FILES
from balancete.sources import archives, blocks, filesystem
from balancete.sources.archives import expand_archives, open_archive
from balancete.sources.delimited import STATEMENT_LAYOUT, read_delimited
from balancete.sources.folders import discover_files, read_folder
from balancete.sources.listings import extract_links
from tests import brute_force
from tests.builders import (
    HEADER,
    NOON,
    archive,
    files,
    make_df,
    write_data_folder,
    write_files,
)
from tests.helpers import assert_same_rows, rows


def _generate_random_files(n_files: int) -> dict[str, bytes]:
    """Generate CSV files with shuffled columns, ragged records and mixed quoting."""
    rng = random.Random(7)

    def format_field(value: str) -> str:
        needs_quotes = value.startswith('"') or any(char in value for char in ";\r\n")
        if needs_quotes or rng.random() < 0.3:
            return '"' + value.replace('"', '""') + '"'
        return value

    def generate_record() -> list[str]:
        lengths = rng.choices(range(5), k=rng.randrange(8))
        return ["".join(rng.choices('ab ;"\n\r\\é𝔸', k=length)) for length in lengths]

    def generate_file() -> bytes:
        header = rng.sample([*HEADER.split(";"), "OTHER"], 6)
        records = [header, *(generate_record() for _ in range(rng.randrange(30)))]
        text = rng.choice(["\n", "\r\n"]).join(
            ";".join(map(format_field, record)) for record in records
        )
        return text.encode(rng.choice(["utf-8", "utf-8-sig"]))

    return {f"d {i % 3}/[{i}] 100%.csv": generate_file() for i in range(n_files)}


@pytest.fixture
def tiny_blocks(monkeypatch):
    """Split even small files into multiple blocks, using reads that split multibyte characters."""
    monkeypatch.setattr(blocks, "BLOCK_RECORDS", 4)
    monkeypatch.setattr(filesystem, "READ_BYTES", 7)


@pytest.mark.parametrize("source", ["table", "folder", "streamed folder", "archive"])
def test_all_sources_return_same_records(
    spark, tmp_path, tiny_blocks, monkeypatch, source
):
    contents = _generate_random_files(40)
    if source == "archive":
        downloads = make_df(
            spark, [("a.zip", 200, NOON, archive(*contents.items()))], DOWNLOADS
        )
        records = expand_archives(downloads).records().drop("file_url")
    elif source == "table":
        records = read_delimited(files(spark, contents), STATEMENT_LAYOUT).records()
    else:
        folder = write_files(tmp_path / "up load", contents)
        monkeypatch.setattr(
            blocks, "MAX_HELD_BYTES", 200 if "streamed" in source else 10_000
        )
        records = read_delimited(read_folder(spark, folder), STATEMENT_LAYOUT).records()
    expected = [
        (path, *record)
        for path, content in contents.items()
        for record in brute_force.read_numbered_records(content)
    ]
    assert_same_rows(records.drop("cd_conta"), expected)


def test_large_file_is_split_into_blocks_without_data_loss(spark):
    long_text = 'say ""x"";\n' * 50_000
    content = "\n".join(
        [HEADER, f'1;2;"{long_text}"', *(f"{n};x" for n in range(1, 25_000))]
    )
    parsed = read_delimited(files(spark, {"big.csv": content}), STATEMENT_LAYOUT)
    records = parsed.records()
    assert parsed.blocks.count() == 3
    assert records.filter("record_no = data_ref").count() == 24_999
    assert records.filter("record_no = 0").first().descricao == long_text.replace(
        '""', '"'
    )


def _split_into_blocks(text: str) -> list[dict]:
    open_stream = partial(io.BytesIO, text.encode())
    return list(blocks.stream_blocks(open_stream, blocks.examine(open_stream)))


@settings(max_examples=2000, deadline=None, database=None)
@given(st.text('a;"\r\n', max_size=20))
def test_record_boundaries_are_correct_with_arbitrary_quoting(body):
    # The trailing quote closes any open quoted field; otherwise it is a literal character.
    text = f'header\n{body}a"'
    [block] = _split_into_blocks(text)
    assert block["fault"] is None
    actual = [brute_force.split_records(record) for record in block["records"]]
    assert actual == [[fields] for fields in brute_force.split_records(text)[1:]]


@settings(max_examples=2000, deadline=None, database=None)
@given(st.text('a;"\n', max_size=20), st.integers(1, 7))
def test_unclosed_quote_is_detected_regardless_of_read_size(text, read_bytes):
    state, quote_start_line = "start", None
    for i, char in enumerate(text):
        if state == "quoted":
            state = "closed" if char == '"' else "quoted"
        elif char == '"' and state != "plain":
            quote_start_line = (
                text.count("\n", 0, i) if state == "start" else quote_start_line
            )
            state = "quoted"
        else:
            state = "start" if char in ";\n" else "plain"
    with patch.object(filesystem, "READ_BYTES", read_bytes):
        scan_result = blocks.examine(partial(io.BytesIO, text.encode("utf-8-sig")))
    assert scan_result.unclosed_line == (
        quote_start_line if state == "quoted" else None
    )


def test_unclosed_quote_is_reported_without_affecting_other_records(spark):
    contents = {
        "open.csv": f'{HEADER}\n"1\n";2\n3;"4\n5;6',
        "good.csv": f"{HEADER}\n7;8",
    }
    records, outcomes = read_delimited(
        files(spark, contents), STATEMENT_LAYOUT
    ).read_once()
    expected = [("1\n", "2"), ("3", '"4'), ("5", "6"), ("7", "8")]
    assert rows(records.select("data_ref", "reg_ans")) == expected
    assert rows(outcomes) == [("good.csv", "ok"), ("open.csv", "unclosed_quote")]


def test_memory_usage_stays_bounded_with_unclosed_quote(tmp_path):
    (tmp_path / "open.csv").write_text(f'{HEADER}\n"' + f"{'x' * 99}\n" * 400_000)
    open_stream = partial(open, tmp_path / "open.csv", "rb")
    tracemalloc.start()
    try:
        block_iter = blocks.stream_blocks(open_stream, blocks.examine(open_stream))
        assert sum(len(block["records"]) for block in block_iter) == 400_000
        assert tracemalloc.get_traced_memory()[1] < 10_000_000
    finally:
        tracemalloc.stop()


def test_query_splits_each_file_once(spark, tmp_path, monkeypatch, caplog):
    n_calls = spark.sparkContext.accumulator(0)
    stream_blocks = blocks.stream_blocks

    def stream_blocks_spy(*args):
        n_calls.add(1)
        return stream_blocks(*args)

    monkeypatch.setattr(blocks, "stream_blocks", stream_blocks_spy)
    staged_files = [("a.csv", NOON, f"{HEADER}\n1".encode()), ("b.csv", NOON, b"DATA")]
    records = uploads.read_delimited(
        spark, write_data_folder(tmp_path, [(STAGED_FILES, staged_files)])
    )
    assert (records.count(), n_calls.value) == (1, 2)
    assert "missing_column: 1 passed over" in caplog.text


def test_archive_member_is_decompressed_once_to_validate_and_once_to_split():
    content = archive(("a.csv", f"{HEADER}\n1"), ("b.txt", "notes"), ("c.csv", b"\xff"))
    with patch.object(
        ZipFile, "open", autospec=True, side_effect=ZipFile.open
    ) as mock_open:
        list(archives._read_member_blocks(content))
    assert [call.args[1] for call in mock_open.mock_calls] == [
        "a.csv",
        "b.txt",
        "c.csv",
        "a.csv",
    ]


@pytest.mark.parametrize("max_held_bytes", [0, 10_000])
def test_folder_files_are_discovered_validated_and_decoded(
    spark, tmp_path, monkeypatch, max_held_bytes
):
    monkeypatch.setattr(blocks, "MAX_HELD_BYTES", max_held_bytes)
    utf8_csv = f"{HEADER}\n1;2;é".encode()
    latin1_csv = f"{HEADER}\n1;2;ç".encode("latin-1")
    contents = {
        "a.csv": utf8_csv,
        "x/y/b.csv": utf8_csv,
        "c.csv": latin1_csv,
        "notes.txt": utf8_csv,
    }
    files_df = read_folder(spark, write_files(tmp_path, contents))

    expected_files = [
        ("a.csv", "a.csv", 61),
        ("c.csv", "c.csv", 60),
        ("x/y/b.csv", "b.csv", 61),
    ]
    assert rows(discover_files(files_df)) == expected_files
    expected_outcomes = [
        ("a.csv", "ok", None),
        ("c.csv", "not_utf8", None),
        ("x/y/b.csv", "ok", "a.csv"),
    ]
    assert (
        rows(check_staged_files(files_df).select("file_path", "outcome", "copy_of"))
        == expected_outcomes
    )
    records = read_delimited(files_df, STATEMENT_LAYOUT, "ISO-8859-1").records()
    assert rows(records.select("descricao")) == [("ç",), ("é",), ("é",), ("é",)]


def test_missing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_folder(spark, str(tmp_path / "nowhere"))


def test_missing_file_is_reported_and_remaining_files_are_read(spark, tmp_path):
    folder = write_files(tmp_path, {"here.csv": f"{HEADER}\n1;2"})
    locations = [(name, f"file:{folder}/{name}") for name in ("here.csv", "gone.csv")]
    files_df = make_df(spark, locations, "file_path string, location string")
    parsed = read_delimited(files_df, STATEMENT_LAYOUT)
    assert rows(parsed.outcomes()) == [("gone.csv", "missing_file"), ("here.csv", "ok")]
    assert parsed.records().count() == 1


def test_open_archive_does_not_raise_on_corruption_at_any_offset():
    valid_zip = archive(("a.csv", HEADER * 5), ("b.txt", "notes"))
    assert open_archive(valid_zip)[1] == {"a.csv": len(HEADER) * 5, "b.txt": 5}
    for offset in range(len(valid_zip)):
        # Deliberately corrupt the archive in two ways: truncate it and flip one byte.
        assert open_archive(valid_zip[:offset]) is None
        corrupt_zip = (
            valid_zip[:offset]
            + bytes([valid_zip[offset] ^ 0xFF])
            + valid_zip[offset + 1 :]
        )
        result = open_archive(corrupt_zip)
        assert result is None or set(result[1].values()) <= {len(HEADER) * 5, 5}


def test_extract_links_matches_browser_html_parsing(spark):
    html = """<![made-up]><abbr href="no.zip"><a title='href="no.zip" >' href="1.zip" href="no.zip">
        <a href="a&notas&#95;&amp;b.zip"/><p title="<a href=no.zip>"><a href><a\nHREF\t=\n2.zip>
        <style>a::after { content: "<a href=no.zip>" }</style><!-- <a href="no.zip">"""
    links = extract_links(make_df(spark, [("u/", 200, html)], LISTING_PAGES))
    expected = [(0, "u/1.zip"), (1, "u/a&notas_&b.zip"), (2, "u/2.zip")]
    assert rows(links.select("link_no", "file_url")) == expected
