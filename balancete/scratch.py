"""Materialize and cache intermediate results so they remain recoverable after executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from balancete.sources.scans import scan_parquet, write_parquet


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder inside the shared folder that ``spark.checkpoint.dir`` sets."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/balancete/{prefix}-{uuid.uuid4().hex}"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="balancete-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Compute a DataFrame once, write it to shared storage and return a scan of the result."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    write_parquet(rows, path)
    return scan_parquet(spark, path, rows.schema)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
