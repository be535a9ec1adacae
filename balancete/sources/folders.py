"""List an upload folder as a DataFrame with one row per file, and classify its files."""

import io
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.functions.paths import base_name
from balancete.operators.aggregates import union_batches
from balancete.operators.partitioning import spread
from balancete.schemas import REGISTRY_FILE_NAME
from balancete.scratch import materialize
from balancete.sources import filesystem
from balancete.sources.per_file import map_files

_ENTRY_SCHEMA = (
    "name string, is_folder boolean, modified_at timestamp_ntz, n_bytes bigint"
)
_FILE_LISTING_SCHEMA = (
    "file_path string, modified_at timestamp_ntz, n_bytes bigint, location string"
)


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the files in a folder, with ``file_path`` relative to it.

    Spark's file sources skip empty files and names that start with ``.`` or ``_``, so executors
    list the folders instead, one level at a time. Each file is later read from its ``location``.
    """
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(f"Folder {folder} does not exist")
    root = filesystem.qualify_path(spark, folder)
    folders = spark.range(1, numPartitions=1).select(F.lit(root).alias("parent"))
    file_listings = []
    while True:
        entries = map_files(
            folders,
            filesystem.list_entries,
            arguments=["parent"],
            keep=["parent"],
            returns=_ENTRY_SCHEMA,
            batch_rows=1000,
        )
        entries = entries.withColumn("location", F.concat_ws("/", "parent", "name"))
        entries = materialize(entries, "listing")
        file_listings.append(entries.filter("NOT is_folder"))
        folders = entries.filter("is_folder").select(F.col("location").alias("parent"))
        if folders.isEmpty():
            break
        folders = spread(folders, "parent")
    relative_path = F.substr("location", F.lit(len(root) + 2)).alias("file_path")
    files = union_batches(file_listings).select(
        relative_path, "modified_at", "n_bytes", "location"
    )
    return spread(files, "file_path")


def write_folder(files: DataFrame, folder: str) -> None:
    """Write each row's ``file_bytes`` to its ``file_path`` under ``folder``, on the executors."""
    root = filesystem.qualify_path(files.sparkSession, folder)

    def write(path: str, content: bytes) -> list[dict]:
        if ".." in path.split("/"):
            raise ValueError(f"The path {path!r} leads out of its folder")
        filesystem.write_file(f"{root}/{path}", io.BytesIO(content))
        return []

    arguments = ["file_path", "file_bytes"]
    map_files(
        files, write, arguments=arguments, keep=[], returns="file_path string"
    ).count()


@dataclass(frozen=True)
class FolderWatcher:
    """Streams a folder's files through an append-only manifest stored in the ``notes`` folder.

    Each path is ingested once, so a file must be complete when it appears under its final name.
    """

    spark: SparkSession
    folder: str
    notes: str
    files_per_batch: int = 10_000

    def look(self) -> None:
        """Poll the folder and append newly discovered files to the manifest."""
        filesystem.make_folder(self.spark, self.notes)
        manifest = self.spark.read.schema(_FILE_LISTING_SCHEMA).parquet(self.notes)
        new_files = read_folder(self.spark, self.folder).join(
            manifest, "file_path", "left_anti"
        )
        new_files = materialize(new_files, "arrivals")
        if n_new_files := new_files.count():
            batches = new_files.repartition(
                -(-n_new_files // self.files_per_batch), "file_path"
            )
            batches.write.parquet(self.notes, mode="append")

    def arrivals(self) -> DataFrame:
        """Return a streaming DataFrame of the files found by past and future `look` calls."""
        reader = self.spark.readStream.schema(_FILE_LISTING_SCHEMA).option(
            "maxFilesPerTrigger", 1
        )
        return reader.parquet(self.notes)


def is_registry_file(path_column: str = "file_path") -> Column:
    """Return a predicate matching the fixed registry file name, in any folder."""
    return base_name(F.col(path_column)) == REGISTRY_FILE_NAME


def is_statement_file(path_column: str = "file_path") -> Column:
    """Return a case-sensitive predicate matching ``.csv`` files other than registry files."""
    return F.col(path_column).endswith(".csv") & ~is_registry_file(path_column)


def discover_files(files: DataFrame) -> DataFrame:
    """List the statement files with their base names and sizes in bytes."""
    file_size = (
        F.col("n_bytes") if "n_bytes" in files.columns else F.octet_length("file_bytes")
    )
    return files.filter(is_statement_file()).select(
        "file_path",
        base_name(F.col("file_path")).alias("file_name"),
        file_size.cast("bigint").alias("n_bytes"),
    )


def with_digest(files: DataFrame) -> DataFrame:
    """Add each file's SHA-256 ``digest``, reading ``location`` if present, else ``file_bytes``."""
    if "location" not in files.columns:
        return files.withColumn("digest", F.sha2("file_bytes", 256))
    return map_files(
        files,
        lambda location: [
            {"digest": filesystem.compute_size_and_checksum(location)["sha256"]}
        ],
        arguments=["location"],
        keep=files.columns,
        returns="digest string",
    )
