"""Log and record non-fatal job errors, such as a failed download or a skipped file."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.schemas import INCIDENTS
from balancete.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def to_incidents(df: DataFrame, subject_col: str, problem: Column) -> DataFrame:
    """Convert each row to an incident with ``subject`` and ``problem`` columns."""
    return df.select(F.col(subject_col).alias("subject"), problem.alias("problem"))


def skipped_file_incidents(outcomes_df: DataFrame, *name_cols: str) -> DataFrame:
    """Return an incident per file with an error, named from columns such as archive and member."""
    skipped_df = outcomes_df.filter(F.col("outcome") != "ok")
    named_df = skipped_df.withColumn("name", F.concat_ws("!", *name_cols))
    return to_incidents(named_df, "name", F.col("outcome"))


def log_incidents(incidents_df: DataFrame) -> int:
    """Log one warning per problem type and return the total number of incidents."""
    summary_rows = (
        incidents_df.groupBy("problem").agg(F.count("*"), F.min("subject")).collect()
    )
    for problem, count, example in sorted(summary_rows):
        log.warning("%s: %d passed over, such as %s", problem, count, example)
    return sum(count for _, count, _ in summary_rows)


def record_incidents(
    warehouse: Warehouse, incidents_df: DataFrame, is_replay: bool = False
) -> None:
    """Log incidents and append them to the incidents table, skipping existing ones on replay."""
    warehouse.create(INCIDENTS)
    if is_replay:
        incidents_df = incidents_df.join(
            warehouse.read(INCIDENTS), ["subject", "problem"], "left_anti"
        )
    if log_incidents(incidents_df):
        warehouse.append(
            INCIDENTS, incidents_df.withColumn("noticed_at", F.current_timestamp())
        )
