"""Helpers for starting ``foreachBatch`` streams and replaying a stored table through them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from balancete.scratch import new_scratch_path
from balancete.sources import filesystem


@dataclass(frozen=True)
class StreamConfig:
    """A stream's checkpoint folder on shared storage and its trigger interval in seconds.

    Without an ``interval``, the stream processes all available data and stops.
    """

    folder: str
    interval: int | None = None


def start_stream(
    df: DataFrame,
    write_batch: Callable[[DataFrame, bool], None],
    config: StreamConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch and a flag for whether it is a replay.

    Spark replays an interrupted batch. The flag lets the writer check for rows it has already
    written only in that rare case, instead of in every batch.
    """
    spark = df.sparkSession

    def write_with_replay_flag(batch: DataFrame, batch_id: int) -> None:
        is_first_attempt = filesystem.try_create_marker(
            spark, f"{config.folder}/attempts/{batch_id}"
        )
        write_batch(batch, not is_first_attempt)

    return start_stream_with_batch_id(df, write_with_replay_flag, config, output_mode)


def start_stream_with_batch_id(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    config: StreamConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch and its 0-based ID, which is stable on replay."""
    periodic_trigger = {"processingTime": f"{config.interval} seconds"}
    trigger = periodic_trigger if config.interval else {"availableNow": True}
    return (
        df.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
        .start(checkpointLocation=config.folder)
    )


def replay(
    df: DataFrame,
    split_by: Sequence[str],
    start_query: Callable[[DataFrame, StreamConfig], StreamingQuery],
    n_chunks: int = 3,
) -> None:
    """Replay a stored table through a streaming job in hash-partitioned, unordered chunks.

    The job stops after each chunk and restarts from its checkpoint for the next.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, "replay")
    chunk_col = F.pmod(F.xxhash64(*split_by), F.lit(n_chunks))
    for chunk_id in range(n_chunks):
        df.filter(chunk_col == chunk_id).write.parquet(f"{folder}/inbox", mode="append")
        stream_df = spark.readStream.schema(df.schema).parquet(f"{folder}/inbox")
        start_query(stream_df, StreamConfig(f"{folder}/progress")).awaitTermination()
