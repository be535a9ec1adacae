"""Limit the size of scan splits and shuffle partitions, regardless of table size.

Statements take over ten times their Parquet size in memory. A task that sorts or aggregates a split
of Spark's default 128 MB holds millions of rows and spills to disk.
"""

import math
import uuid
from collections.abc import Callable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from balancete.sources import filesystem

MAX_SPLIT_BYTES = 16 << 20

# Shuffled statements take about three times their Parquet size.
_PARTITIONS_PER_SPLIT = 4

# A split reads whole row groups, so it may exceed its target size by one row group.
_ROW_GROUPS_PER_SPLIT = 4

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_MERGE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_COUNT_SETTING = "spark.sql.shuffle.partitions"


def scan_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Scan a Parquet file or folder in splits of at most `MAX_SPLIT_BYTES`, or one row group."""

    def read(session: SparkSession) -> DataFrame:
        return session.read.schema(schema).parquet(path)

    if filesystem.size(spark, path) <= MAX_SPLIT_BYTES:
        return read(spark)
    return scan_with_small_splits(spark, read)


def write_parquet(rows: DataFrame, path: str) -> None:
    """Write a new Parquet folder with row groups small enough for `scan_parquet` to split.

    By default, a task writes up to 128 MB per row group, so every downstream task that reads one
    is as large as the task that wrote it.
    """
    row_group_bytes = MAX_SPLIT_BYTES // _ROW_GROUPS_PER_SPLIT
    with_small_shuffle_partitions(rows).write.option(
        "parquet.block.size", row_group_bytes
    ).parquet(path)


def scan_with_small_splits(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Return the scan created by ``read``, with splits of at most `MAX_SPLIT_BYTES`.

    Split size is configured on the session that creates the scan. The scan is created in a cloned
    session and passed back as a global temp view, so the caller's configuration never changes.
    """
    if _get_conf_bytes(spark, _SPLIT_SETTING) <= MAX_SPLIT_BYTES:
        return read(spark)
    return _transfer_to_session(
        read(_clone_session(spark, {_SPLIT_SETTING: MAX_SPLIT_BYTES})), spark
    )


def with_small_shuffle_partitions(rows: DataFrame) -> DataFrame:
    """Prepare ``rows`` for a write with shuffle partitions capped at about `MAX_SPLIT_BYTES`.

    By default, AQE coalesces shuffle partitions to 64 MB, and they grow larger once the session's
    partition count is reached. Here that count scales with the input size. The settings are applied
    in a cloned session, unless the input is small or the DataFrame is cached.
    """
    settings = _compute_shuffle_settings(rows)
    return (
        _transfer_to_session(rows, _clone_session(rows.sparkSession, settings))
        if settings
        else rows
    )


def get_shuffle_partition_count(rows: DataFrame) -> int:
    """Return the partition count that `with_small_shuffle_partitions` uses for ``rows``."""
    session_default = int(rows.sparkSession.conf.get(_COUNT_SETTING))
    return _compute_shuffle_settings(rows).get(_COUNT_SETTING, session_default)


def _compute_shuffle_settings(rows: DataFrame) -> dict[str, int]:
    spark = rows.sparkSession
    storage_level = rows.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        return {}
    n_splits = math.ceil(_estimate_input_bytes(rows) / MAX_SPLIT_BYTES)
    if n_splits <= 1:
        return {}
    n_partitions = max(
        int(spark.conf.get(_COUNT_SETTING)), _PARTITIONS_PER_SPLIT * n_splits
    )
    partition_bytes = min(_get_conf_bytes(spark, _MERGE_SETTING), MAX_SPLIT_BYTES)
    return {_COUNT_SETTING: n_partitions, _MERGE_SETTING: partition_bytes}


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Sum the sizes of the DataFrame's input files; non-file sources count as zero bytes."""
    spark = rows.sparkSession
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sources = map(leaves.apply, range(leaves.size()))
    sizes = [
        scan.stats().sizeInBytes()
        for scan in sources
        if scan.nodeName() == "LogicalRelation"
    ]
    unknown_size = _get_conf_bytes(spark, "spark.sql.defaultSizeInBytes")
    if unknown_size in sizes:
        # Spark has no size statistics for a full scan of a partitioned table.
        folders = {unquote(path.rpartition("/")[0]) for path in rows.inputFiles()}
        sizes += [
            filesystem.size(spark, folder)
            for folder in folders
            if "=" in folder.rpartition("/")[2]
        ]
    return sum(size for size in sizes if size != unknown_size)


def _get_conf_bytes(spark: SparkSession, setting: str) -> int:
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return parse_bytes(spark.conf.get(setting))


def _clone_session(spark: SparkSession, changes: Mapping[str, int]) -> SparkSession:
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if spark.conf.isModifiable(name) or not name.startswith("spark."):
            session.conf.set(name, value)
    for name, value in changes.items():
        session.conf.set(name, value)
    return session


def _transfer_to_session(rows: DataFrame, session: SparkSession) -> DataFrame:
    view_name = f"balancete_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)
