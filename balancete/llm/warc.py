"""Write pages to WARC archives with payload deduplication, and read archives back.

Tasks read and write the files directly, so the folder must be on storage shared by all executors.
"""

import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.llm.tables import find_hot_keys, join_salted, materialize
from balancete.llm.tasks import map_rows, get_shuffle_partitions
from balancete.llm.warc_records import (
    CorruptArchiveError,
    digest,
    format_record,
    read_records,
)
from balancete.sources import filesystem

TARGET_ARCHIVE_BYTES = 64 << 20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"

# Maps output columns to WARC header fields. Fields prefixed with "X-" are non-standard extensions.
_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "url": "WARC-Target-URI",
    "date": "WARC-Date",
    "page_id": "X-Page-ID",
    "original_record_id": "WARC-Refers-To",
    "original_url": "WARC-Refers-To-Target-URI",
    "original_date": "WARC-Refers-To-Date",
    "original_page_id": "X-Refers-To-Page-ID",
}
_PAYLOAD_LENGTH_HEADER = "X-Payload-Length"


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    archive_bytes: int = TARGET_ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return a file manifest.

    Among pages sharing a payload of at least ``min_revisit_bytes``, the one with the largest ID is
    written as a response and the rest as revisits of it. Ties are broken by the largest URL, then
    the latest date. Duplicate rows all get the same record type. A null ``html`` is treated as
    empty, a null ID ranks last, and a null ID or URL is omitted from the record. The record date is
    the ``fetched_at`` timestamp (assumed UTC if it has no time zone), defaulting to the Unix epoch.

    The manifest has each file's ``location``, ``n_records`` and ``n_bytes``. Read from it instead
    of listing the folder, since failed tasks may leave orphaned files.
    """
    capture = _build_capture_struct(pages)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    content_hash = F.sha2(payload, 256).alias("content")
    captures = pages.select(
        capture.alias("capture"), payload.alias("payload"), content_hash
    )

    candidates = captures.filter(F.length("payload") >= min_revisit_bytes)
    groups = candidates.groupBy("content").agg(
        F.count("*").alias("n"), F.max("capture").alias("first")
    )
    duplicates = materialize(groups.filter("n > 1"), "payloads")
    joined = join_salted(
        captures,
        duplicates,
        "content",
        find_hot_keys(duplicates, "content", "n"),
        "left",
    )
    original = F.when(F.col("first") != F.col("capture"), F.col("first")).alias(
        "original"
    )
    records = joined.select("capture", original, "content", "payload")

    folder = filesystem.qualify_path(pages.sparkSession, folder)
    write_partition = partial(_write_files, folder=folder, archive_bytes=archive_bytes)
    manifest = map_rows(
        records, write_partition, "location string, n_records long, n_bytes long"
    )
    return materialize(manifest, "archives")


def read_archives(manifest: DataFrame, *, with_payload: bool = True) -> DataFrame:
    """Read the archives at ``location`` into one row per record, with its offset and length.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, even for revisit records,
    whose ``payload`` is null. A corrupt file or a payload digest mismatch fails the job.
    """
    schema = (
        f"location string, offset long, length long, {', '.join(f'{c} string' for c in _HEADER_FIELDS)},"
        " payload_bytes long, payload_digest string, payload binary"
    )
    locations = manifest.select("location").repartition(
        get_shuffle_partitions(manifest)
    )
    records = map_rows(
        locations, partial(_read_files, with_payload=with_payload), schema
    )
    id_columns = {
        name: F.col(name).try_cast("long") for name in ("page_id", "original_page_id")
    }
    return records.withColumns(id_columns).drop(*([] if with_payload else ["payload"]))


def _build_capture_struct(pages: DataFrame) -> Column:
    fetched_at = F.col("fetched_at")
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    fetched_at_utc = {
        "timestamp": F.timestamp_add("SECOND", F.unix_seconds(fetched_at), epoch),
        "timestamp_ntz": fetched_at,
    }.get(dict(pages.dtypes).get("fetched_at"), epoch)
    whole_seconds = F.substring_index(
        F.coalesce(fetched_at_utc, epoch).cast("string"), ".", 1
    )
    date = F.concat(F.translate(whole_seconds, " ", "T"), F.lit("Z"))
    return F.struct("page_id", "url", date.alias("date"))


def _write_files(
    rows: Iterable[tuple], folder: str, archive_bytes: int
) -> Iterator[tuple]:
    records = (_format_page_record(*row) for row in rows)
    for first_record in records:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        buffer = io.BytesIO()
        n_records = 1
        buffer.writelines([_format_warcinfo_record(filename), first_record])
        while buffer.tell() < archive_bytes and (record := next(records, None)):
            buffer.write(record)
            n_records += 1
        n_bytes = buffer.tell()
        buffer.seek(0)
        filesystem.write_file(f"{folder}/{filename}", buffer)
        yield f"{folder}/{filename}", n_records, n_bytes


def _format_warcinfo_record(filename: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return format_record(
        fields, b"software: balancete\r\nformat: WARC File Format 1.1\r\n"
    )


def _format_page_record(
    capture: dict, original: dict | None, content_hash: str, payload: bytes
) -> bytes:
    def with_record_id(capture: dict) -> dict:
        # IDs are deterministic so that a revisit can reference a record written by another task.
        id_hash = sha256(repr([*capture.values(), content_hash]).encode()).digest()
        return {
            "record_id": f"<{uuid.UUID(bytes=id_hash[:16], version=5).urn}>"
        } | capture

    values = {"record_type": "revisit" if original else "response"} | with_record_id(
        capture
    )
    if original:
        values |= {
            f"original_{name}": value
            for name, value in with_record_id(original).items()
        }
    fields = {_HEADER_FIELDS[name]: value for name, value in values.items()} | {
        "WARC-Profile": _REVISIT_PROFILE if original else None,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        _PAYLOAD_LENGTH_HEADER: len(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER.format(len(payload)).encode()
    return format_record(fields, http_header if original else http_header + payload)


def _read_files(rows: Iterable[tuple], with_payload: bool) -> Iterator[tuple]:
    for (location,) in rows:
        file = filesystem.open_file(location)
        with pa.BufferedInputStream(file, filesystem.READ_BYTES) as stream:
            for record in read_records(stream):
                expected_digest = record.stated_digest
                if record.field("WARC-Type") == "revisit":
                    length = record.field(_PAYLOAD_LENGTH_HEADER)
                    payload_info = (
                        int(length) if length else None,
                        expected_digest,
                        None,
                    )
                else:
                    payload = record.payload
                    payload_info = (
                        len(payload),
                        digest(payload),
                        payload if with_payload else None,
                    )
                if expected_digest not in (None, payload_info[1]):
                    raise CorruptArchiveError(
                        f"Wrong digest at byte {record.offset} of {location}"
                    )
                fields = map(record.field, _HEADER_FIELDS.values())
                yield location, record.offset, record.length, *fields, *payload_info
