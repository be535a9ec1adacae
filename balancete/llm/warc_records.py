"""Serialize and parse WARC 1.1 (ISO 28500) records, with one gzip member per record."""

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_FAST_COMPRESSION = 1
_READ_BYTES = 1 << 14
_BLANK_LINE = b"\r\n\r\n"
_CONTROL_CHARS = re.compile(r"[\x00-\x1f]")
_HEX_SHA1 = re.compile(r"[0-9A-F]{40}")


class WarcRecord(NamedTuple):
    """A record's byte range, header fields (keyed by lowercase name) and content block."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, excluding any HTTP header."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block

    @property
    def stated_digest(self) -> str | None:
        """The payload SHA-1 from the header, in `digest` format; None if no SHA-1 is declared."""
        algorithm, _, value = (
            self.fields.get("warc-payload-digest", "").upper().partition(":")
        )
        if algorithm not in ("SHA1", "SHA-1"):
            return None
        return (
            b32encode(bytes.fromhex(value)).decode()
            if _HEX_SHA1.fullmatch(value)
            else value
        )

    def field(self, name: str) -> str | None:
        """Return a header field, stripping WARC 1.0 angle brackets from target URIs."""
        value = self.fields.get(name.lower())
        is_bracketed = value and value.startswith("<") and value.endswith(">")
        return (
            value[1:-1]
            if is_bracketed and name.lower().endswith("target-uri")
            else value
        )


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or contains an invalid WARC record."""


def digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 of a payload, as used in archives and their indexes."""
    return b32encode(sha1(payload).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and gzip a record, omitting null fields and escaping header control characters."""
    field_lines = (
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    lines = ["WARC/1.1", *field_lines, f"Content-Length: {len(block)}"]
    header = "\r\n".join(
        _CONTROL_CHARS.sub(lambda match: quote(match[0]), line) for line in lines
    )
    record = b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, _FAST_COMPRESSION, _GZIP_WBITS)


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Stream records from an archive, keeping one in memory at a time."""
    offset, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        try:
            while pending and not decompressor.eof:
                chunks.append(decompressor.decompress(pending))
                length += len(pending) - len(decompressor.unused_data)
                pending = (
                    decompressor.unused_data
                    if decompressor.eof
                    else stream.read(_READ_BYTES)
                )
        except zlib.error as error:
            raise CorruptArchiveError(
                f"The record at byte {offset} is corrupt"
            ) from error

        header, _, body = b"".join(chunks).partition(_BLANK_LINE)
        version, *lines = header.decode(errors="replace").split("\r\n")
        split_lines = (line.partition(":") for line in lines)
        fields = {name.lower(): value.strip(" \t") for name, _, value in split_lines}
        block = body.removesuffix(_BLANK_LINE)
        is_complete = decompressor.eof and fields.get("content-length") == str(
            len(block)
        )
        if not (is_complete and version.startswith("WARC/")):
            raise CorruptArchiveError(
                f"There is no single whole record at byte {offset}"
            )
        yield WarcRecord(offset, length, fields, block)
        offset += length
