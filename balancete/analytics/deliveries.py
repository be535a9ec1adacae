"""Data quality checks on a delivery's files, columns and timeliness, before or during a load."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancete.analytics.measures import statement_quarter
from balancete.functions.dates import quarter_end, quarter_number
from balancete.functions.numbers import null_to_zero
from balancete.functions.paths import file_quarter_start
from balancete.operators.aggregates import count_by
from balancete.operators.columns import parse_amounts, parse_dates, parse_keys
from balancete.operators.filters import drop_missing, filter_without_pushdown
from balancete.operators.joins import lookup_join
from balancete.operators.ranking import value_at_percentile
from balancete.operators.statements import REJECTION_REASONS, validate_statements
from balancete.schemas import LEDGER_VALUES, RECORD_ID, STATEMENT_FIELDS
from balancete.scratch import materialize
from balancete.sources.archives import inspect_archives
from balancete.sources.blocks import split_files_into_blocks
from balancete.sources.delimited import STATEMENT_LAYOUT, DelimitedFiles
from balancete.sources.folders import is_statement_file, with_digest


def check_archives(downloads: DataFrame) -> DataFrame:
    """Validate each downloaded archive; ``copy_of`` points to an identical earlier archive."""
    inspected = inspect_archives(with_digest(downloads), ["file_url", "digest"])
    return _mark_duplicates(inspected, "file_url")


def check_staged_files(files: DataFrame) -> DataFrame:
    """Validate each statement file's encoding and header, and mark duplicates in ``copy_of``."""
    statement_files = with_digest(files.filter(is_statement_file()))
    blocks = split_files_into_blocks(statement_files, ["file_path", "digest"])
    return _mark_duplicates(
        DelimitedFiles(blocks, STATEMENT_LAYOUT).summary(), "file_path"
    )


def _mark_duplicates(files: DataFrame, id_col: str) -> DataFrame:
    """Replace ``digest`` with ``copy_of``: the min ``id_col`` per digest, null for the original."""
    files = materialize(files, "checked-files")
    originals = (
        files.groupBy("digest")
        .agg(F.min(id_col).alias("original"), F.count("*").alias("n_files"))
        .filter(F.col("n_files") > 1)
    )
    copy_of = F.nullif(F.col("original"), F.col(id_col)).alias("copy_of")
    joined = lookup_join(files, originals, ["digest"], "left")
    return joined.select(*files.drop("digest").columns, copy_of)


def reconcile_load(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Count read, loaded, rejected and duplicate records per file, with a control total."""
    is_valid = F.col("reason").isNull()
    n_copies = F.col("n_copies")
    value_cols = [F.when(is_valid, F.col(name)).alias(name) for name in LEDGER_VALUES]
    validated = validate_statements(records, registry)
    return (
        count_by(validated, ["source_file", "reason", *value_cols], "n_copies")
        .groupBy("source_file")
        .agg(
            F.sum(n_copies).alias("n_read"),
            F.count_if(is_valid).alias("n_loaded"),
            *(
                F.sum(F.when(F.col("reason") == reason, n_copies).otherwise(0)).alias(
                    f"n_{reason}"
                )
                for reason in REJECTION_REASONS
            ),
            F.sum(F.when(is_valid, n_copies - 1).otherwise(0)).alias("n_duplicate"),
            F.count_if(is_valid & F.col("data_ref").isNull()).alias("n_undated"),
            null_to_zero(F.sum("vl_saldo_final")).alias("total"),
        )
    )


def profile_columns(records: DataFrame) -> DataFrame:
    """Count null, blank and distinct values in each raw text column, per file."""
    value, n_rows = F.col("value"), F.col("n_rows")
    unpivoted = records.unpivot(
        "source_file", list(STATEMENT_FIELDS), "column_name", "value"
    )
    return (
        count_by(unpivoted, ["source_file", "column_name", "value"])
        .groupBy("source_file", "column_name")
        .agg(
            F.sum(n_rows).alias("n_rows"),
            F.sum(F.when(value.isNull(), n_rows).otherwise(0)).alias("n_null"),
            F.sum(F.when(F.trim(value) == "", n_rows).otherwise(0)).alias("n_blank"),
            F.count(value).alias("n_distinct"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def find_misdated_records(records: DataFrame) -> DataFrame:
    """Find records dated outside the quarter in their source file name."""
    file_quarter = file_quarter_start(F.col("source_file")).alias("file_quarter")
    parsed = parse_dates(records).select(*RECORD_ID, file_quarter, "data_ref")
    offset = quarter_number(F.col("data_ref")) - quarter_number(F.col("file_quarter"))
    return filter_without_pushdown(
        parsed.withColumn("quarters_off", offset), F.col("quarters_off") != 0
    )


def compute_filing_delays(records: DataFrame) -> DataFrame:
    """Compute per-quarter statistics on the days from quarter end to a filing's first arrival."""
    first_received_on = F.min("received_at").cast("date")
    delay_counts = (
        drop_missing(parse_dates(parse_keys(records)), ["reg_ans", "data_ref"])
        .withColumn("quarter_start", statement_quarter())
        .groupBy("reg_ans", "quarter_start")
        .agg(
            F.datediff(first_received_on, quarter_end(F.col("quarter_start"))).alias(
                "days"
            ),
            (F.min("received_at") != F.max("received_at")).alias("was_resent"),
        )
        .groupBy("quarter_start", "days")
        .agg(F.count("*").alias("n"), F.count_if("was_resent").alias("n_resent"))
    )

    # Window partitions stay small: one row per distinct delay, regardless of the insurer count.
    window = Window.partitionBy("quarter_start")
    return (
        delay_counts.withColumn(
            "n_below", F.sum("n").over(window.orderBy("days")) - F.col("n")
        )
        .withColumn("n_total", F.sum("n").over(window))
        .groupBy("quarter_start")
        .agg(
            F.sum("n").alias("n_filings"),
            F.sum("n_resent").alias("n_resent"),
            value_at_percentile("days", 50).alias("median_days"),
            value_at_percentile("days", 90).alias("p90_days"),
            F.max("days").alias("max_days"),
        )
    )


def daily_intake(records: DataFrame) -> DataFrame:
    """Count records and invalid fields per arrival date, for batch or streaming input."""
    has_bad_amount = (
        F.col("vl_saldo_inicial").isNull() | F.col("vl_saldo_final").isNull()
    )
    parsed = (
        records.transform(parse_keys).transform(parse_amounts).transform(parse_dates)
    )
    return parsed.groupBy(F.col("received_at").cast("date").alias("received_on")).agg(
        F.count("*").alias("n_records"),
        F.count_if(F.col("reg_ans").isNull()).alias("n_bad_key"),
        F.count_if(has_bad_amount).alias("n_bad_amount"),
        F.count_if(F.col("data_ref").isNull()).alias("n_bad_date"),
    )
