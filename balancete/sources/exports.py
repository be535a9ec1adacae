"""CSV exports for spreadsheets: UTF-8, semicolon-delimited, with a header and doubled quotes.

The latest export is always in the ``current`` subfolder. Each export is written to a staging folder
and renamed once complete, so readers never see a partial export or a mix of two. Nothing is
deleted: the previous export is archived under ``_earlier``, which data readers treat as hidden.
"""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from balancete.operators.partitioning import repartition_for_write
from balancete.sources import filesystem

_CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
}
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_export(df: DataFrame, folder: str, partition_column: str) -> str:
    """Write ``df`` as the new current export, partitioned by ``partition_column``."""
    spark = df.sparkSession
    folder = folder.rstrip("/")
    export_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    staging_path = f"{folder}/_draft-{export_id}"
    current_path = _current_export_path(folder)
    writer = repartition_for_write(df, partition_column).write.partitionBy(
        partition_column
    )
    writer.csv(staging_path, **_CSV_OPTIONS, **_PRESERVE_WHITESPACE_OPTIONS)
    if filesystem.exists(spark, current_path):
        filesystem.make_folder(spark, f"{folder}/_earlier")
        filesystem.rename(spark, current_path, f"{folder}/_earlier/until-{export_id}")
    filesystem.rename(spark, staging_path, current_path)
    return current_path


def read_export(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the current export, distinguishing empty strings from nulls."""
    # Spark reads a quoted empty field as null unless nullValue is a sentinel that matches no field.
    return spark.read.csv(
        _current_export_path(folder),
        schema,
        multiLine=True,
        mode="FAILFAST",
        nullValue=uuid.uuid4().hex,
        **_CSV_OPTIONS,
    )


def _current_export_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/current"
