"""Repartitioning helpers that balance work across tasks without changing results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.sources.scans import get_shuffle_partition_count

# Above this partition count, Spark tracks only each task's average shuffle block size. A frequent
# value among many rare ones then looks small, so a rebalance doesn't split its partition.
_MAX_MEASURED_PARTITIONS = 2000


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition small, compute-heavy data across many tasks; Spark sizes tasks by bytes."""
    spark = df.sparkSession
    n_shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(spark.sparkContext.defaultParallelism, n_shuffle_partitions), *keys
    )


def repartition_for_write(
    df: DataFrame, partition_col: str, n_writers: int = 4
) -> DataFrame:
    """Repartition so that a partitioned write produces few, well-sized files.

    A rare partition value goes to ``n_writers`` tasks instead of producing a small file in every
    task. Frequent values can use more: the rebalance splits partitions above Spark's advisory size.
    """
    n_partitions = min(get_shuffle_partition_count(df), _MAX_MEASURED_PARTITIONS)
    with_writer = df.withColumn("writer_no", F.spark_partition_id() % n_writers)
    return with_writer.hint("rebalance", n_partitions, partition_col, "writer_no").drop(
        "writer_no"
    )


def is_partitioned_for_write(
    df: DataFrame, partition_col: str, n_writers: int = 4
) -> bool:
    """Check whether a partitioned write would produce few files without `repartition_for_write`."""
    files = df.select(F.spark_partition_id().alias("task_no"), partition_col).distinct()
    counts = F.count("*"), F.count_distinct("task_no"), F.count_distinct(partition_col)
    n_files, n_tasks, n_values = files.agg(*counts).first()
    return n_files <= n_writers * (n_tasks + n_values)
