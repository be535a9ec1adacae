"""Read semicolon-delimited files, resolving columns by name from each file's header.

Spark's CSV source binds all files of a scan to one column order, cannot number records, and hides
encoding errors. Here each block includes its file's header, so files of any layout share one scan.
All values remain strings. Empty fields, and fields missing from short records, are null.
"""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.scratch import materialize
from balancete.sources.blocks import UNCLOSED_QUOTE, split_files_into_blocks

_BLOCK_FIELDS = ("fault", "header", "first_record", "records")
_FIELD_PATTERN = r'((?:"[^"]*")*+[^;]*);'


@dataclass(frozen=True)
class Layout:
    """Mapping from header names to output column names for one file type."""

    required: dict[str, str]
    optional: dict[str, str] = field(default_factory=dict)


# Header names used in the published statement and registry files.
STATEMENT_LAYOUT = Layout(
    required={
        "DATA": "data_ref",
        "REG_ANS": "reg_ans",
        "DESCRICAO": "descricao",
        "VL_SALDO_INICIAL": "vl_saldo_inicial",
        "VL_SALDO_FINAL": "vl_saldo_final",
    },
    optional={"CD_CONTA": "cd_conta"},
)
REGISTRY_LAYOUT = Layout(
    required={"Registro_ANS": "registro_ans", "Razao_Social": "razao_social"},
    optional={"Nome_Fantasia": "nome_fantasia", "Modalidade": "modalidade", "UF": "uf"},
)


@dataclass(frozen=True)
class DelimitedFiles:
    """Files with a shared layout, split into blocks. Non-block columns identify the source file."""

    blocks: DataFrame
    layout: Layout

    @property
    def _file_id(self) -> list[str]:
        return [name for name in self.blocks.columns if name not in _BLOCK_FIELDS]

    def records(self) -> DataFrame:
        """Return one row per record of the usable files; ``record_no`` starts at 0 in each file."""
        return _select_records(self._parse())

    def outcomes(self) -> DataFrame:
        """Return one row per file with its ``outcome``: ``ok`` or an error code."""
        first_blocks = self.blocks.filter(F.col("first_record") == 0)
        return self._with_outcome(first_blocks).select(*self._file_id, "outcome")

    def read_once(self) -> tuple[DataFrame, DataFrame]:
        """Materialize the parsed files in scratch storage and return `records` and `outcomes`."""
        parsed = materialize(self._parse(), "records")
        first_rows = parsed.filter("record_no = 0 OR record_no IS NULL")
        return _select_records(parsed), first_rows.select(*self._file_id, "outcome")

    def summary(self) -> DataFrame:
        """Return each file's outcome, header, missing columns and record count."""
        has_header = F.col("header").isNotNull()
        return (
            self._with_outcome(self.blocks)
            .groupBy(
                *self._file_id,
                "outcome",
                F.array_join("names", ";").alias("header_line"),
                F.array_join("missing", ";").alias("missing_columns"),
            )
            .agg(F.sum(F.when(has_header, F.size("records"))).alias("n_records"))
        )

    def _parse(self) -> DataFrame:
        """Return records with their file's outcome; a file with none gets one unnumbered row."""
        column_mapping = self.layout.required | self.layout.optional
        file_id_columns = self._file_id
        positions = [
            (F.array_position("names", name) - 1).cast("int").alias(f"{column}_at")
            for name, column in column_mapping.items()
        ]
        usable_records = F.when(is_usable(), F.col("records"))
        blocks = self._with_outcome(
            self.blocks.hint("rebalance", *file_id_columns, "first_record")
        )
        tokenized = (
            blocks.select("*", *positions)
            .select("*", F.posexplode_outer(usable_records).alias("offset", "record"))
            .withColumn("fields", _split_fields(F.col("record")))
        )
        values = [
            _parse_field(F.get("fields", F.col(f"{column}_at"))).alias(column)
            for column in column_mapping.values()
        ]
        record_no = (F.col("first_record") + F.col("offset")).alias("record_no")
        return tokenized.select(*file_id_columns, "outcome", record_no, *values)

    def _with_outcome(self, blocks: DataFrame) -> DataFrame:
        outcome = (
            F.when(F.col("fault") != UNCLOSED_QUOTE, F.col("fault"))
            .when(F.col("header").isNull(), "no_header")
            .when(F.size("missing") > 0, "missing_column")
            .otherwise(F.coalesce("fault", F.lit("ok")))
        )
        return (
            blocks.withColumn(
                "names", F.transform(_split_fields(F.col("header")), _unquote)
            )
            .withColumn(
                "missing", F.array_except(F.lit(sorted(self.layout.required)), "names")
            )
            .withColumn("outcome", outcome)
        )


def read_delimited(
    files: DataFrame, layout: Layout, fallback_encoding: str | None = None
) -> DelimitedFiles:
    """Read a DataFrame of files; each file's ``file_path`` becomes its records' ``source_file``."""
    renamed = files.withColumnRenamed("file_path", "source_file")
    return DelimitedFiles(
        split_files_into_blocks(renamed, ["source_file"], fallback_encoding), layout
    )


def is_usable() -> Column:
    """Return a predicate matching files whose outcome allows their records to be read."""
    return F.col("outcome").isin("ok", UNCLOSED_QUOTE)


def _select_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("record_no").isNotNull()).drop("outcome")


def _split_fields(record: Column) -> Column:
    """Split a record on unquoted semicolons, preserving the quotes in each field."""
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(";")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(record.contains('"'), quoted_fields).otherwise(F.split(record, ";"))


def _unquote(text: Column) -> Column:
    unquoted = F.replace(
        F.substring(text, 2, F.length(text) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(text.startswith('"') & text.endswith('"'), unquoted).otherwise(text)


def _parse_field(text: Column) -> Column:
    return F.when(~text.isin("", '""'), _unquote(text))
