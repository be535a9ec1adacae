"""Load files in checkpointed batches (waves), so a load can resume after any interruption."""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.jobs.loading import finish_statements, load_statements
from balancete.schemas import FILE_LOG, LEDGER_WITH_LINEAGE
from balancete.scratch import materialize
from balancete.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _FileBatch:
    """A batch of files and their name range. The batch size bounds the broadcast size."""

    files: DataFrame
    n_files: int
    first: str
    last: str

    def select_from(self, records_df: DataFrame) -> DataFrame:
        in_range_df = records_df.filter(
            F.col("source_file").between(self.first, self.last)
        )
        return in_range_df.join(F.broadcast(self.files), "source_file", "left_semi")


def load_pending_files(
    warehouse: Warehouse,
    records_df: DataFrame,
    files_per_wave: int = 10_000,
    on_wave_written: Callable[[int], None] | None = None,
) -> int:
    """Load the files not yet marked as loaded in the file log, and return their count.

    A batch's files are logged as ``started`` before their rows are written and as ``loaded`` after.
    Files from an interrupted run are resumed, so every record is stored exactly once.
    ``on_wave_written`` receives the 1-based batch number after the write, before logging it.
    """
    if files_per_wave < 1:
        raise ValueError(f"files_per_wave must be at least 1, not {files_per_wave}")
    warehouse.create(FILE_LOG, LEDGER_WITH_LINEAGE)
    pending_df = materialize(
        _find_pending_files(warehouse, records_df), "pending-files"
    )
    interrupted_df = pending_df.filter("was_started")
    new_files_df = pending_df.filter("NOT was_started")
    batches = chain(
        (
            (finish_statements, batch)
            for batch in _iter_file_batches(interrupted_df, files_per_wave)
        ),
        (
            (load_statements, batch)
            for batch in _iter_file_batches(new_files_df, files_per_wave)
        ),
    )

    n_loaded = 0
    for batch_no, (load_fn, batch) in enumerate(batches, start=1):
        warehouse.append(FILE_LOG, batch.files.withColumn("outcome", F.lit("started")))
        load_fn(warehouse, batch.select_from(records_df))
        if on_wave_written:
            on_wave_written(batch_no)
        warehouse.append(FILE_LOG, batch.files.withColumn("outcome", F.lit("loaded")))
        log.info("Loaded wave %d: %s to %s", batch_no, batch.first, batch.last)
        n_loaded += batch.n_files
    return n_loaded


def _find_pending_files(warehouse: Warehouse, records_df: DataFrame) -> DataFrame:
    is_loaded = F.bool_or(F.col("outcome") == "loaded").alias("is_loaded")
    file_status_df = warehouse.read(FILE_LOG).groupBy("source_file").agg(is_loaded)
    return (
        records_df.select("source_file")
        .distinct()
        .join(file_status_df, "source_file", "left")
        .filter(~F.col("is_loaded").eqNullSafe(True))
        .select("source_file", F.col("is_loaded").isNotNull().alias("was_started"))
    )


def _iter_file_batches(files_df: DataFrame, batch_size: int) -> Iterator[_FileBatch]:
    while True:
        batch_df = files_df.orderBy("source_file").limit(batch_size)
        stats = batch_df.agg(
            F.count("*"), F.min("source_file"), F.max("source_file")
        ).first()
        batch = _FileBatch(batch_df, *stats)
        if batch.n_files:
            yield batch
        if batch.n_files < batch_size:
            return
        files_df = files_df.filter(F.col("source_file") > batch.last)
