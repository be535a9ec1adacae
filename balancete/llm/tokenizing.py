"""Encode text to token ids and decode it back. Rows are processed independently, with no shuffle.

The tokenizer, whose size depends on its vocabulary, is serialized with the tasks, so only the
driver needs access to the tokenizer file.
"""

from collections.abc import Sequence
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from balancete.llm.arrays import to_binary_array, flatten_bytes, to_strings
from balancete.llm.bpe import Tokenizer
from balancete.llm.tasks import Columns, add_columns

# Each distinct word is encoded once per slice, so larger slices reduce repeated work.
_MAX_BATCH_BYTES = 4 << 20
_MAX_BATCH_TOKENS = 1 << 20


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, *, keep: Sequence[str] | None = None
) -> DataFrame:
    """Append ``ids`` and ``n_tokens`` for the full ``text`` to the ``keep`` columns (default: all).

    Null or empty text produces no ids. Special tokens are not added, but any that appear literally
    in the text are encoded as their ids. ``is_lossless`` indicates whether decoding the ids
    reproduces the text byte for byte. Duplicate rows are preserved.
    """

    def encode(texts: pa.Array) -> Columns:
        ids = tokenizer.encode(texts)
        is_lossless = pc.equal(
            tokenizer.decode(ids), to_binary_array(*flatten_bytes(texts))
        )
        return ids, pc.list_value_length(ids), is_lossless

    schema = "ids array<int>, n_tokens long, is_lossless boolean"
    return add_columns(docs, ["text"], encode, schema, keep, _MAX_BATCH_BYTES)


def decode_ids(
    df: DataFrame, tokenizer: Tokenizer, *, keep: Sequence[str] | None = None
) -> DataFrame:
    """Append the ``text`` decoded from ``ids`` to the ``keep`` columns (default: all).

    Special tokens are included. A null list decodes to an empty string, null and unknown ids are
    skipped, and invalid UTF-8 sequences are replaced with U+FFFD.
    """

    def decode(ids: pa.Array) -> Columns:
        return [to_strings(tokenizer.decode(ids))]

    return add_columns(df, ["ids"], decode, "text string", keep, _MAX_BATCH_TOKENS)


def audit_round_trip(
    docs: DataFrame, tokenizer: Tokenizer, *, keep: Sequence[str] | None = None
) -> DataFrame:
    """Encode and decode ``text``, adding only ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    The ids are hashed as little-endian 32-bit integers, and the decoded text as UTF-8.
    """

    def audit(texts: pa.Array) -> Columns:
        ids = tokenizer.encode(texts)
        flat_ids = ids.values.to_numpy().astype("<u4")
        spans = pairwise(ids.offsets.to_pylist())
        return (
            pc.list_value_length(ids),
            [sha256(flat_ids[start:end]).hexdigest() for start, end in spans],
            [
                sha256(text.encode()).hexdigest()
                for text in to_strings(tokenizer.decode(ids))
            ],
        )

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return add_columns(docs, ["text"], audit, schema, keep, _MAX_BATCH_BYTES)
