"""Validate and deduplicate the raw registry of active insurers by registration number."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.functions.numbers import parse_key
from balancete.operators.aggregates import first_per_group
from balancete.operators.columns import parse_keys
from balancete.schemas import MAX_TEXT_LENGTH, RECORD_ID


def _ensure_source_file(records: DataFrame) -> DataFrame:
    """Add an empty ``source_file`` column if missing, since single-file deliveries may omit it."""
    if "source_file" in records.columns:
        return records
    return records.withColumn("source_file", F.lit(""))


def _rejection_reason() -> Column:
    is_key_invalid = parse_key(F.col("registro_ans")).isNull()
    is_name_too_long = F.length("razao_social") > MAX_TEXT_LENGTH
    return F.when(is_key_invalid, "bad_key").when(is_name_too_long, "long_name")


def get_accepted_insurers(records: DataFrame) -> DataFrame:
    """Return the first valid record per key, with ``registro_ans`` parsed as a number.

    Records are ordered by file and position. All other columns keep their raw values.
    """
    valid = _ensure_source_file(records).filter(_rejection_reason().isNull())
    return first_per_group(parse_keys(valid), ["registro_ans"], RECORD_ID)


def get_accepted_keys(records: DataFrame) -> DataFrame:
    """Return only the ``registro_ans`` keys of `get_accepted_insurers`, without ordering."""
    return (
        parse_keys(records.filter(_rejection_reason().isNull()))
        .select("registro_ans")
        .distinct()
    )


def get_rejected_insurers(records: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the raw records that are not in ``accepted``, with their rejection ``reason``."""
    rejected = _ensure_source_file(records).join(
        accepted.select(*RECORD_ID), list(RECORD_ID), "left_anti"
    )
    return rejected.withColumn("reason", _rejection_reason().otherwise("duplicate_key"))


def find_key_violations(records: DataFrame) -> DataFrame:
    """Find primary key violations: duplicate keys, and null or invalid keys grouped under null."""
    return (
        parse_keys(records)
        .groupBy("registro_ans")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("razao_social").alias("n_names"),
            F.min("record_no").alias("first_record"),
        )
        .filter(F.col("registro_ans").isNull() | (F.col("n_rows") > 1))
    )


def merge_registries(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """Merge a full snapshot into the stored registry, recording each insurer's ``change_kind``.

    Insurers missing from the snapshot are soft-deleted (marked inactive) because ledger rows still
    reference them.
    """
    previous = stored.select(
        "registro_ans",
        F.col("razao_social").alias("stored_name"),
        F.lit(True).alias("was_stored"),
    )
    is_active = F.col("record_no").isNotNull()
    change_kind = (
        F.when(F.col("was_stored").isNull(), "added")
        .when(~is_active, "removed")
        .when(F.col("razao_social").eqNullSafe(F.col("stored_name")), "unchanged")
        .otherwise("renamed")
    )
    name = F.when(is_active, F.col("razao_social")).otherwise(F.col("stored_name"))
    return previous.join(accepted, "registro_ans", "full").select(
        "registro_ans",
        name.alias("razao_social"),
        F.when(change_kind == "renamed", F.col("stored_name")).alias("previous_name"),
        is_active.alias("is_active"),
        change_kind.alias("change_kind"),
        *RECORD_ID,
    )


def filter_active_insurers(registry: DataFrame) -> DataFrame:
    """Filter out insurers that a merge has marked as inactive in the stored registry."""
    if "is_active" not in registry.columns:
        return registry
    return registry.filter(~F.col("is_active").eqNullSafe(False))
