"""Read ZIP archives from a downloads table. Tasks stream members without extracting to disk."""

import io
import lzma
import struct
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import Any, BinaryIO
from zipfile import BadZipFile, ZipFile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.sources.blocks import BLOCK_COLUMNS, examine, stream_blocks
from balancete.sources.delimited import STATEMENT_LAYOUT, DelimitedFiles
from balancete.sources.filesystem import read_chunks
from balancete.sources.per_file import map_files

# Exceptions raised by zipfile for truncated, corrupt, encrypted or unsupported content.
_CORRUPT_ARCHIVE_ERRORS = (
    BadZipFile,
    EOFError,
    IndexError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    struct.error,
    zlib.error,
)


def is_archive() -> Column:
    """Return a predicate for downloads with HTTP status 200 and a URL ending in ``.zip``."""
    return (F.col("http_status") == 200) & F.col("file_url").endswith(".zip")


def _get_uncompressed_size(open_member: Callable[[], BinaryIO]) -> int:
    with open_member() as member:
        return sum(map(len, read_chunks(member)))


def open_archive(
    content: bytes | None, scan_member: Callable = _get_uncompressed_size
) -> tuple[ZipFile, dict[str, Any]] | None:
    """Validate all members and return the archive with their sizes, or None if any is corrupt.

    Pass a custom ``scan_member`` to collect other metadata in the same pass. Directory entries
    are skipped. If several entries share a full name, the last one is used.
    """
    try:
        archive = ZipFile(io.BytesIO(content or b""))
        names = dict.fromkeys(
            name for name in archive.namelist() if not name.endswith("/")
        )
        return archive, {
            name: scan_member(partial(archive.open, name)) for name in names
        }
    except _CORRUPT_ARCHIVE_ERRORS:
        return None


def inspect_archives(
    downloads: DataFrame, keep: Sequence[str] = ("file_url",)
) -> DataFrame:
    """Return each archive's ``outcome`` (ok, empty, damaged), member count and uncompressed size."""
    return map_files(
        downloads.filter(is_archive()),
        _inspect_archive,
        arguments=["file_bytes"],
        keep=keep,
        returns="outcome string, n_members bigint, unpacked_bytes bigint",
    )


def _inspect_archive(content: bytes | None) -> Iterator[dict]:
    if (result := open_archive(content)) is None:
        yield {"outcome": "damaged"}
        return
    _, member_sizes = result
    yield {
        "outcome": "ok" if member_sizes else "empty",
        "n_members": len(member_sizes),
        "unpacked_bytes": sum(member_sizes.values()),
    }


def expand_archives(
    downloads: DataFrame, keep: Sequence[str] = ("file_url",)
) -> DelimitedFiles:
    """Read the ``.csv`` members of all archives as statement files, identified by ``member_name``.

    A corrupt archive yields no records and is reported as one skipped file with no member name.
    """
    blocks = map_files(
        downloads.filter(is_archive()),
        _read_member_blocks,
        arguments=["file_bytes"],
        keep=keep,
        returns=f"member_name string, {BLOCK_COLUMNS}",
    )
    return DelimitedFiles(blocks, STATEMENT_LAYOUT)


def _read_member_blocks(content: bytes | None) -> Iterator[dict]:
    if (result := open_archive(content, examine)) is None:
        yield {"fault": "damaged_archive", "first_record": 0}
        return
    archive, member_profiles = result
    for name, profile in member_profiles.items():
        if name.endswith(".csv"):
            for block in stream_blocks(partial(archive.open, name), profile):
                yield {"member_name": name} | block
