"""File and folder operations on shared storage that Spark's readers and writers don't cover.

Functions that take a session use its Hadoop file systems. The others run on executors, where only
Arrow's file systems are available, and expect a location from `qualify_path`.
"""

import hashlib
import re
import shutil
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import SparkSession

READ_BYTES = 1 << 20

_LOCATION = re.compile(
    r"(?P<scheme>[^:/]+):(?://(?P<authority>[^/]*))?(?P<path>/.*)", re.DOTALL
)

# Hadoop URI schemes mapped to their Arrow equivalents, where the names differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _get_hadoop_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme, so it resolves the same on every node."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's immediate children."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they don't exist."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. ``new_path`` must not exist, but its parent folder must."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_hadoop_fs_and_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def try_create_marker(spark: SparkSession, path: str) -> bool:
    """Create an empty marker file if it doesn't exist, and return whether this call created it."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return fs.createNewFile(hadoop_path)


def _get_arrow_fs_and_path(location: str) -> tuple[FileSystem, str]:
    parts = _LOCATION.fullmatch(location)
    if parts is None:
        raise ValueError(f"{location!r} lacks a scheme such as file: or hdfs:")
    scheme = _ARROW_SCHEMES.get(parts["scheme"], parts["scheme"])
    return FileSystem.from_uri(
        f"{scheme}://{parts['authority'] or ''}{quote(parts['path'])}"
    )


def list_entries(location: str) -> Iterator[dict]:
    """Yield metadata for a folder's immediate children, including hidden and empty ones."""
    fs, path = _get_arrow_fs_and_path(location)
    for entry in fs.get_file_info(FileSelector(path, allow_not_found=True)):
        yield {
            "name": entry.base_name,
            "is_folder": entry.type == FileType.Directory,
            "modified_at": entry.mtime,
            "n_bytes": entry.size,
        }


def open_file(location: str) -> BinaryIO:
    """Open a file for sequential reading."""
    fs, path = _get_arrow_fs_and_path(location)
    return fs.open_input_stream(path, compression=None)


def write_file(location: str, content: BinaryIO) -> None:
    """Write to a hidden temporary file and rename it, so readers never see a partial write."""
    fs, path = _get_arrow_fs_and_path(location)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
    fs.create_dir(folder)
    with fs.open_output_stream(temp_path, compression=None) as target:
        shutil.copyfileobj(content, target, READ_BYTES)
    fs.move(temp_path, path)


def compute_size_and_checksum(location: str) -> dict:
    """Read a whole file and return its size (``n_bytes``) and hex digest (``sha256``)."""
    digest, n_bytes = hashlib.sha256(), 0
    with open_file(location) as stream:
        for chunk in read_chunks(stream):
            digest.update(chunk)
            n_bytes += len(chunk)
    return {"n_bytes": n_bytes, "sha256": digest.hexdigest()}


def read_chunks(stream: BinaryIO) -> Iterator[bytes]:
    """Yield chunks of up to `READ_BYTES` until the stream is exhausted."""
    while chunk := stream.read(READ_BYTES):
        yield chunk
