"""Predefined queries that take ``(spark, data_dir)`` and apply each operator to a whole table.

They report counts and digests, so that two runs or two versions of a corpus can be compared without
storing the texts. The operators themselves return the texts, spans, ids and files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.llm import (
    capture_index,
    decontamination,
    quality,
    repeats,
    secret_scan,
    simhash,
    tokenizing,
    url_filter,
    warc,
)
from balancete.llm.bpe import load_tokenizer
from balancete.scratch import new_scratch_path

# The (verdict, host, path) rules applied by `url_filter_results`.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing all repeated passages of at least 400 bytes."""
    docs = read_table(spark, data_dir, "documents")
    return repeats.remove_repeats(docs, keep=["doc_id"]).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("removed_spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's secrets by known format, and list all findings as ``kind:start:end``.

    An assignment's span runs from its keyword to the end of its value.
    """
    docs = read_table(spark, data_dir, "documents")
    findings = secret_scan.find_secrets(
        docs, secret_scan.SecretScanner(whole_matches=True), keep=["doc_id"]
    )
    known_kinds = [fmt.kind for fmt in secret_scan.SECRET_FORMATS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return findings.select(
        "doc_id",
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in known_kinds),
        F.sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the first document in its near-duplicate group."""
    groups = simhash.group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality filter."""
    results = quality.evaluate_quality(read_table(spark, data_dir, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return results.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words covered by benchmark 10-grams and the matching items for each document."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        _array_size("near_item_ids").alias("n_near_items"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back, and return each page's capture index entry."""
    files = warc.write_archives(
        read_table(spark, data_dir, "pages"), new_scratch_path(spark, "warc")
    )
    records = warc.read_archives(files, with_payload=False).filter(
        "record_type != 'warcinfo'"
    )
    metadata_cols = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    captures = records.withColumnRenamed("original_page_id", "refers_to").select(
        *metadata_cols, "url", "date", "location", "offset", "length"
    )
    return capture_index.build_capture_histories(captures).select(
        *metadata_cols, "url_key", "capture_no"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the default tokenizer, and hash both results."""
    docs = read_table(spark, data_dir, "documents")
    return tokenizing.audit_round_trip(docs, load_tokenizer(), keep=["doc_id"])


def url_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by applying `URL_RULES` to its URL and aliases."""
    rules = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules_df = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rules))
        .toDF("verdict", "host", "path")
    )
    return url_filter.filter_urls(read_table(spark, data_dir, "pages"), rules_df)


def _array_size(values: Column | str) -> Column:
    return F.size(values).cast("long")
