import gzip
import io
import random
from base64 import b32encode
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha1

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from balancete.llm import capture_index, warc
from balancete.llm.queries import archive_round_trip
from balancete.llm.warc_records import CorruptArchiveError, format_record, read_records
from tests.llm.corpus import to_multiset, generate_text, with_clashing_columns

PAGE_SCHEMA = "page_id long, url string, html string"


@given(st.lists(st.lists(st.text("abé", max_size=3)).map(sorted), max_size=12))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    merged = capture_index.merge_sorted([iter(run) for run in runs])
    assert list(merged) == sorted(line for run in runs for line in run)


def test_detects_corrupt_archives():
    # The archives are intentionally corrupted for this test.
    record = format_record({"WARC-Type": "resource"}, b"content" * 100)
    assert [parsed.block for parsed in read_records(io.BytesIO(record * 2))] == [
        b"content" * 100
    ] * 2
    for corrupt_archive in (record[:-3], record + b"junk", gzip.compress(b"no record")):
        with pytest.raises(CorruptArchiveError):
            list(read_records(io.BytesIO(corrupt_archive)))


def test_reads_alternative_digest_and_uri_formats(spark, tmp_path):
    def write_and_read(filename, record_types, digests):
        record_headers = [
            {
                "WARC-Type": record_type,
                "WARC-Target-URI": "<http://a.org/>",
                "WARC-Payload-Digest": digest,
            }
            for record_type in record_types
            for digest in digests
        ]
        (tmp_path / filename).write_bytes(
            b"".join(format_record(headers, b"page") for headers in record_headers)
        )
        files_df = spark.range(1).select(
            F.lit((tmp_path / filename).as_uri()).alias("location")
        )
        return warc.read_archives(files_df).select("url", "payload_digest").collect()

    hex_digest = sha1(b"page").hexdigest()
    base32_digest = b32encode(sha1(b"page").digest()).decode()
    digest_variants = [
        f"sha1:{hex_digest}",
        f"SHA-1:{hex_digest.upper()}",
        f"sha1:{base32_digest.lower()}",
    ]
    expected = [("http://a.org/", base32_digest)]
    assert (
        write_and_read("sound.warc.gz", ["response", "revisit"], digest_variants)
        == expected * 6
    )
    assert (
        write_and_read("unchecked.warc.gz", ["response"], [None, f"sha256:{'0' * 64}"])
        == expected * 2
    )
    # The digest is intentionally incorrect for this test.
    with pytest.raises(PythonException, match="Wrong digest"):
        write_and_read("spoilt.warc.gz", ["response"], [f"SHA1:{'0' * 40}"])


def test_edge_case_pages_and_many_duplicates_round_trip(spark, tmp_path, no_broadcast):
    # The last field is the original page's ID for a revisit record, or None for a response.
    cases = [
        (1, "http://a.org/", None, 2),
        (2, None, "", None),
        (3, "http://a.org/\r\nWARC-Type: forged", "é\r\n\r\nWARC/1.1\r\n\r\n", None),
        (4, "http://b.org/", generate_text(1, 200_000), None),
        (5, "http://c.org/", "twice", None),
        (5, "http://c.org/", "twice", None),
        (None, "http://d.org/", "twice", 5),
        *((i, "http://e.org/", "flood", 999) for i in range(100, 999)),
        (999, "http://e.org/", "flood", None),
    ]
    pages_df = spark.createDataFrame(
        [case[:3] for case in cases], PAGE_SCHEMA
    ).coalesce(3)
    input_df = with_clashing_columns(pages_df, "payload", "content", "fetched_at")
    input_df.write.parquet(f"{tmp_path}/pages.parquet")

    def build_expected_row(page_id, _, html, original_id):
        payload = (html or "").encode()
        digest = b32encode(sha1(payload).digest()).decode()
        return (
            page_id,
            len(payload),
            digest,
            "revisit" if original_id else "response",
            original_id,
        )

    actual = archive_round_trip(spark, tmp_path).collect()
    assert to_multiset(row[:5] for row in actual) == to_multiset(
        build_expected_row(*case) for case in cases
    )


def test_records_are_readable_by_offset_with_standard_gzip(spark, tmp_path, set_conf):
    set_conf("spark.sql.session.timeZone", "America/Sao_Paulo")
    rows = [(i, f"http://a.org/{i}", generate_text(i % 8, 200)) for i in range(10)]
    fetched_at = F.lit(datetime(2025, 1, 2, 3, 4, 5, tzinfo=UTC))
    pages_df = (
        spark.createDataFrame(rows, PAGE_SCHEMA)
        .coalesce(1)
        .withColumn("fetched_at", fetched_at)
    )
    files_df = warc.write_archives(pages_df, str(tmp_path), archive_bytes=3000)
    assert files_df.count() > 2
    records = {row.page_id: row for row in warc.read_archives(files_df).collect()}
    for page_id, url, html in rows:
        record = records[page_id]
        archive = (tmp_path / record.location.rpartition("/")[2]).read_bytes()
        raw = gzip.decompress(
            archive[record.offset : record.offset + record.length]
        ).decode()
        assert raw.startswith("WARC/1.1\r\n") and f"WARC-Target-URI: {url}\r\n" in raw
        assert record.date == "2025-01-02T03:04:05Z"
        assert record.payload == (None if page_id < 2 else html.encode())
    assert records[0].original_record_id == records[8].record_id

    files_df = warc.write_archives(pages_df, str(tmp_path), min_revisit_bytes=10_000)
    assert warc.read_archives(files_df).filter("record_type = 'response'").count() == 10


def test_capture_histories_are_sorted_and_hot_key_spans_shards(spark):
    rng = random.Random(1)
    urls = [
        "https://www.hot.org/",
        "http://hot.org",
        None,
        "http://a.org/x y",
        "http://é.com/",
    ]
    dates = [None, *(f"20{year}-01-01T00:00:00Z" for year in range(10, 30))]
    rows = [(rng.choice(urls), rng.choice(dates), rng.randrange(5)) for _ in range(600)]
    records_df = spark.createDataFrame(
        rows, "url string, date string, line long"
    ).coalesce(3)
    actual = capture_index.build_capture_histories(
        records_df, 7, run_lines=45, block_lines=2
    ).collect()
    assert to_multiset(row[:3] for row in actual) == to_multiset(rows)

    actual.sort(key=lambda row: (row.shard, row.position))
    keys = [(row.url_key, row.timestamp) for row in actual]
    assert keys == sorted(keys)
    capture_counts = Counter(row.url_key for row in actual).values()
    assert [row.capture_no for row in actual] == [
        i + 1 for n in capture_counts for i in range(n)
    ]
    assert len({row.shard for row in actual if row.url_key == "org,hot)/"}) >= 3


def test_handles_empty_input(spark, tmp_path):
    spark.createDataFrame([], PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert archive_round_trip(spark, tmp_path).collect() == []


@pytest.mark.parametrize(
    "moment",
    [
        "TIMESTAMP '2025-03-01 09:30:15.5-03:00'",
        "TIMESTAMP_NTZ '2025-03-01 12:30:15.5'",
    ],
)
def test_record_dates_are_utc_regardless_of_session_time_zone(
    spark, set_conf, tmp_path, moment
):
    set_conf("spark.sql.session.timeZone", "Asia/Tokyo")
    pages_df = spark.range(2).selectExpr(
        "id AS page_id",
        "'' AS url",
        "'' AS html",
        f"if(id = 1, {moment}, NULL) AS fetched_at",
    )
    records_df = warc.read_archives(warc.write_archives(pages_df, str(tmp_path)))
    dates = records_df.select("page_id", "date").dropna().collect()
    assert dict(dates) == {0: "1970-01-01T00:00:00Z", 1: "2025-03-01T12:30:15Z"}
