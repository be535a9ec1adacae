"""Parse, validate and deduplicate raw statement records (all strings) into typed ledger rows.

A record is identified by ``source_file`` and ``record_no``. It is rejected for the first of these
reasons that applies: ``bad_key``, ``long_description``, ``bad_amount``, ``unknown_insurer`` and
``duplicate``. A missing date or description does not cause rejection.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.functions.dates import parse_date
from balancete.functions.numbers import parse_amount, parse_key
from balancete.functions.text import clean_text
from balancete.operators.aggregates import first_per_group
from balancete.operators.filters import drop_missing, filter_without_pushdown
from balancete.operators.joins import (
    DuplicateKeyBloomFilter,
    fits_broadcast,
    select_insurer_keys,
    lookup_join,
    filter_possible_matches,
    salted_join,
)
from balancete.schemas import LEDGER_VALUES, MAX_TEXT_LENGTH, RECORD_ID
from balancete.scratch import materialize

# Row-level rejection reasons, which don't depend on other records.
REJECTION_REASONS = ("bad_key", "long_description", "bad_amount", "unknown_insurer")

# Records are duplicates if they come from the same file and match on all parsed values.
DUPLICATE_KEY = (*LEDGER_VALUES, "source_file")

# Number of records the chunked loader processes at a time.
CHUNK_SIZE = 50_000


def _parse_ledger_columns(fold_accents: bool = True) -> dict[str, Column]:
    return {
        "reg_ans": parse_key(F.col("reg_ans")),
        "descricao": clean_text(F.col("descricao"), fold_accents),
        "vl_saldo_final": parse_amount(F.col("vl_saldo_final")),
        "vl_saldo_inicial": parse_amount(F.col("vl_saldo_inicial")),
        "data_ref": parse_date(F.col("data_ref")),
    }


def conform_schema(records: DataFrame) -> DataFrame:
    """Cast records to the ledger schema, dropping none; list invalid columns in ``misfits``."""
    presence_flags = {f"has_{name}": F.col(name).isNotNull() for name in LEDGER_VALUES}
    valid_description = F.when(
        F.length("descricao") <= MAX_TEXT_LENGTH, F.col("descricao")
    )
    invalid_cols = [
        F.when(F.col(f"has_{name}") & F.col(name).isNull(), name)
        for name in LEDGER_VALUES
    ]
    return (
        records.withColumns(presence_flags | _parse_ledger_columns())
        .withColumn("descricao", valid_description)
        .select(
            *RECORD_ID, *LEDGER_VALUES, F.concat_ws(",", *invalid_cols).alias("misfits")
        )
    )


def validate_statements(
    records: DataFrame, registry: DataFrame | None, fold_accents: bool = True
) -> DataFrame:
    """Parse each record and add its rejection ``reason``, or null if it passes row-level checks.

    Does not check for duplicates. Without a registry, every insurer is treated as known.
    """
    parsed_cols = _parse_ledger_columns(fold_accents)
    keyed = records.withColumn("reg_ans", parsed_cols.pop("reg_ans"))
    if registry is None:
        keyed = keyed.withColumn("is_known", F.lit(True))
    else:
        known_insurers = select_insurer_keys(registry).withColumn(
            "is_known", F.lit(True)
        )
        keyed = lookup_join(keyed, known_insurers, ["reg_ans"], "left")

    # Cleaning never lengthens a string, so jobs that drop the description clean only long values.
    is_too_long = (F.octet_length("descricao") > MAX_TEXT_LENGTH) & (
        F.length(parsed_cols["descricao"]) > MAX_TEXT_LENGTH
    )
    reason = (
        F.when(F.col("reg_ans").isNull(), "bad_key")
        .when(F.col("is_long"), "long_description")
        .when(
            F.col("vl_saldo_final").isNull() | F.col("vl_saldo_inicial").isNull(),
            "bad_amount",
        )
        .when(F.col("is_known").isNull(), "unknown_insurer")
    )
    parsed = keyed.withColumns(parsed_cols | {"is_long": is_too_long})
    return parsed.withColumn("reason", reason).drop("is_long", "is_known")


def get_valid_statements(
    records: DataFrame, registry: DataFrame | None, fold_accents: bool = True
) -> DataFrame:
    """Return the parsed records that pass `validate_statements`, including duplicates."""
    validated = validate_statements(records, registry, fold_accents)
    return filter_without_pushdown(validated, F.col("reason").isNull()).drop("reason")


def get_accepted_statements(
    records: DataFrame, registry: DataFrame | None
) -> DataFrame:
    """Return a delivery's valid ledger rows, deduplicated by keeping the first occurrence."""
    return (
        get_valid_statements(records, registry)
        .groupBy(*DUPLICATE_KEY)
        .agg(F.min("record_no").alias("record_no"))
        .select(*RECORD_ID, *LEDGER_VALUES)
    )


def get_invalid_statements(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the raw records that fail `validate_statements`, with their rejection ``reason``."""
    validated = _validate_with_raw_record(records, registry)
    return filter_without_pushdown(validated, F.col("reason").isNotNull()).select(
        "delivered.*", "reason"
    )


def classify_statements(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Return parsed values for valid records and raw values for invalid ones."""
    is_valid = F.col("reason").isNull()
    parsed_cols = [F.when(is_valid, F.col(name)).alias(name) for name in LEDGER_VALUES]
    raw_record = F.when(~is_valid, F.col("delivered")).alias("delivered")
    return _validate_with_raw_record(records, registry).select(
        *RECORD_ID, *parsed_cols, "reason", raw_record
    )


def split_statements(
    records: DataFrame, registry: DataFrame, stored: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split a delivery into accepted ledger rows and raw rejected records with their ``reason``.

    A record that matches a ``stored`` row also counts as a duplicate. Only duplicate candidates are
    shuffled. The shuffle just counts duplicates; their raw values are looked up afterwards.
    """
    is_valid = F.isnull("reason")
    is_new = F.col("is_new")
    df = materialize(classify_statements(records, registry), "checked").withColumn(
        "is_new", F.lit(True)
    )
    if stored is not None:
        existing = filter_possible_matches(
            stored, df, ["source_file", "reg_ans"]
        ).select(*DUPLICATE_KEY)
        df = df.unionByName(
            existing.withColumn("is_new", F.lit(False)), allowMissingColumns=True
        )

    dedupe_cols = (*DUPLICATE_KEY, "reason", "delivered")
    unique, candidates = DuplicateKeyBloomFilter(df, dedupe_cols).split(df)
    groups = candidates.groupBy(*dedupe_cols).agg(
        F.min("record_no").alias("record_no"),
        F.bool_and(is_new).alias("is_new"),
        F.bool_or(is_new).alias("is_delivered"),
        F.count("*").alias("n_copies"),
    )
    groups = materialize(
        groups.filter("is_delivered").hint("rebalance", "source_file"), "repeated"
    )

    deduplicated = unique.unionByName(groups.select(*unique.columns)).filter(is_new)
    accepted_record_no = F.when(is_new, F.col("record_no")).alias("loads")
    duplicate_keys = groups.filter(is_valid & (F.col("n_copies") > 1)).select(
        _dedupe_key(), accepted_record_no
    )
    accepted = deduplicated.filter(is_valid).select(*RECORD_ID, *LEDGER_VALUES)
    invalid = deduplicated.filter(~is_valid).select("delivered.*", "reason")
    return accepted, invalid.union(_find_duplicate_records(records, duplicate_keys))


def _find_duplicate_records(records: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Return raw records with a duplicate ``key``, except the accepted one identified by ``loads``.

    Only records of insurers with a duplicate key in the same file are parsed again.
    """
    file_insurers = duplicate_keys.select(
        "key.source_file", F.col("key.reg_ans").alias("insurer")
    )
    keyed = records.withColumn("insurer", parse_key(F.col("reg_ans")))
    parsed_cols = _parse_ledger_columns() | {
        "reg_ans": F.col("insurer"),
        "delivered": F.struct(*records.columns),
    }
    prefiltered = filter_possible_matches(keyed, file_insurers, file_insurers.columns)
    candidates = drop_missing(prefiltered.withColumns(parsed_cols)).select(
        "delivered", "record_no", _dedupe_key()
    )
    if fits_broadcast(duplicate_keys):
        duplicates = candidates.join(F.broadcast(duplicate_keys), "key")
    else:
        candidates = materialize(
            filter_possible_matches(candidates, duplicate_keys, ["key"]), "suspects"
        )
        duplicates = salted_join(candidates, duplicate_keys, ["key"])
    duplicates = duplicates.filter("record_no IS DISTINCT FROM loads")
    return duplicates.select("delivered.*", F.lit("duplicate").alias("reason"))


def _validate_with_raw_record(records: DataFrame, registry: DataFrame) -> DataFrame:
    return validate_statements(
        records.withColumn("delivered", F.struct(*records.columns)), registry
    )


def _dedupe_key() -> Column:
    """Pack the deduplication columns into a struct for null-safe comparison."""
    return F.struct(*DUPLICATE_KEY).alias("key")


def exclude_records(df: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop the rows whose source file and record number appear in ``excluded``."""
    # Record numbers compress so well that Spark would broadcast millions of them without the hint.
    ids = excluded.select("record_no", "source_file").hint("merge")
    return df.join(ids, ids.columns, "left_anti")


def exclude_existing_rows(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Drop parsed rows already in ``existing`` for the same file, using null-safe comparison."""
    keyed = df.select("*", _dedupe_key())
    return lookup_join(
        keyed, existing.select(_dedupe_key()), ["key"], "left_anti"
    ).drop("key")


def find_duplicate_candidates(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the distinct stored rows that may match a parsed row in ``batch``.

    This avoids shuffling a large table to deduplicate a small batch.
    """
    grouped = filter_possible_matches(stored, batch, DUPLICATE_KEY).groupBy(
        *DUPLICATE_KEY
    )
    return materialize(grouped.agg(F.min("record_no").alias("record_no")), "held")


def dedupe_first(records: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Keep each insurer's first record in every chunk of a file, whether or not it is valid.

    The original columns stay unparsed. ``insurer`` is the numeric key (null for all invalid keys),
    and ``n_dropped`` counts the insurer's other records in chunk ``chunk_no``.
    """
    if chunk_size < 1:
        raise ValueError(f"chunk_size must be at least 1, not {chunk_size}")
    chunk_start = F.col("record_no") - F.pmod("record_no", F.lit(chunk_size))
    chunked = records.withColumns(
        {
            "chunk_no": F.call_function("div", chunk_start, F.lit(chunk_size)),
            "insurer": parse_key(F.col("reg_ans")),
        }
    )
    n_dropped = (F.count("*") - 1).alias("n_dropped")
    keys = ["source_file", "chunk_no", "insurer"]
    return first_per_group(chunked, keys, ["record_no"], n_dropped)
