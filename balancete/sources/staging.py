"""Write downloaded files and archive members to a shared staging folder, on the executors.

Each file gets its own folder, named by a hash of its source. This prevents name collisions and path
traversal, and makes task retries and reruns idempotent. ``n_bytes`` and ``sha256`` are computed by
reading each staged file back. If sanitizing changes a member's name, its full original name and
archive URL are recorded in an `ORIGIN_METADATA_FILE` sidecar.
"""

import hashlib
import io
import json
import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions.paths import file_year
from balancete.schemas import REGISTRY_FILE_NAME
from balancete.sources.archives import open_archive
from balancete.sources.filesystem import (
    compute_size_and_checksum,
    qualify_path,
    write_file,
)
from balancete.sources.per_file import map_files

ORIGIN_METADATA_FILE = "_origin.json"

_STAGED_FILE_SCHEMA = "file_path string, location string, n_bytes bigint, sha256 string"
_MAX_NAME_LENGTH = 200


def stage_members(archives: DataFrame, folder: str) -> DataFrame:
    """Stage each archive member under the year in its archive's name, returning one row each.

    A corrupt archive stages nothing and produces one row with a null ``member_name``.
    """
    root = qualify_path(archives.sparkSession, folder)

    def stage_archive(url: str, year: int | None, content: bytes) -> Iterator[dict]:
        if (opened := open_archive(content)) is None:
            yield {"member_name": None}
            return
        archive, member_names = opened
        year_folder = "unknown_year" if year is None else str(year)
        for name in member_names:
            member_folder = f"{year_folder}/{_hashed_folder_name(url, name)}"
            safe_name = _sanitize_file_name(name)
            if safe_name != name.rpartition("/")[2]:
                metadata = json.dumps({"file_url": url, "member_name": name})
                write_file(
                    f"{root}/{member_folder}/{ORIGIN_METADATA_FILE}",
                    io.BytesIO(metadata.encode()),
                )
            with archive.open(name) as member:
                yield {"member_name": name} | _stage_file(
                    root, f"{member_folder}/{safe_name}", member
                )

    return map_files(
        archives.withColumn("source_year", file_year(F.col("file_url"))),
        stage_archive,
        arguments=["file_url", "source_year", "file_bytes"],
        keep=["file_url", "source_year"],
        returns=f"member_name string, {_STAGED_FILE_SCHEMA}",
    )


def stage_registries(downloads: DataFrame, folder: str) -> DataFrame:
    """Stage the ``file_bytes`` of each ``page_url`` under the fixed registry file name."""
    root = qualify_path(downloads.sparkSession, folder)

    def stage_registry(page_url: str, content: bytes) -> Iterator[dict]:
        path = f"registry/{_hashed_folder_name(page_url)}/{REGISTRY_FILE_NAME}"
        yield _stage_file(root, path, io.BytesIO(content))

    return map_files(
        downloads,
        stage_registry,
        arguments=["page_url", "file_bytes"],
        keep=["page_url"],
        returns=_STAGED_FILE_SCHEMA,
    )


def _stage_file(root: str, path: str, content: BinaryIO) -> dict:
    location = f"{root}/{path}"
    write_file(location, content)
    return {"file_path": path, "location": location} | compute_size_and_checksum(
        location
    )


def _hashed_folder_name(*source_parts: str) -> str:
    return hashlib.sha256("\0".join(source_parts).encode()).hexdigest()[:32]


def _sanitize_file_name(member_name: str) -> str:
    """Return the base name, left-truncated and made safe for any storage and visible to Spark."""
    name = member_name.rpartition("/")[2][-_MAX_NAME_LENGTH:]
    return re.sub(r"\A[._]|[^A-Za-z0-9._() -]", "-", name) or "-"
