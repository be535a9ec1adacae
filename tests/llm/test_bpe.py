import os
import random
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from balancete.llm import bpe, tokenizing
from balancete.llm.queries import read_table, token_round_trip
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_documents_df,
    with_clashing_columns,
)

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TEXT_FRAGMENTS = [
    *"  \n\t'''stdmlaé漢1²!=-\x1c\x85\xa0\u3000\U0001f600",
    "re",
    "ve",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(str(TOKENIZER_DIR / bpe.DEFAULT_VOCABULARY))


def expected_ids(library, texts):
    return [library.encode(text or "", add_special_tokens=False).ids for text in texts]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_token_ids_match_tokenizers_library(tokenizer, library, texts):
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == expected_ids(library, texts)
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_encodes_full_vocabulary_and_long_words(tokenizer, library):
    rng = random.Random(1)
    texts = library.decode_batch([[token_id] for token_id in range(50_256)])
    texts += ["".join(rng.choices(texts, k=3)) for _ in range(20_000)]
    texts += [
        unit * n
        for unit in ("a", "=", "\n", " ", "ab", "0")
        for n in (*range(140), 20_000)
    ]
    texts += ["".join(rng.choices("etaoinshr", k=30_000))]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == expected_ids(library, texts)


def merge_by_rank(word, merges):
    parts = [bytes([byte]) for byte in word]
    while ranked := [
        (merges.index(p), i) for i, p in enumerate(pairwise(parts)) if p in merges
    ]:
        pos = min(ranked)[1]
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts


@pytest.mark.parametrize("seed", range(20))
def test_token_pairs_are_compatible_iff_reencoding_preserves_them(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 12:
        if b"".join(pair := (rng.choice(tokens), rng.choice(tokens))) not in tokens:
            tokens.append(b"".join(pair))
            merges.append(pair)
    vocab = {
        token: n
        for n, token in enumerate([bytes([b]) for b in range(256)] + tokens[2:])
    }
    tokenizer = bpe.Tokenizer(vocab, merges, {})

    reachable = [token for token in tokens if merge_by_rank(token, merges) == [token]]
    pairs = [[left, right] for left in reachable for right in reachable]
    actual = tokenizer.compatible(*np.array([[vocab[a], vocab[b]] for a, b in pairs]).T)
    assert actual.tolist() == [
        merge_by_rank(b"".join(pair), merges) == pair for pair in pairs
    ]

    words = [left + right for left in (b"", *tokens) for right in tokens]
    expected = [[vocab[part] for part in merge_by_rank(word, merges)] for word in words]
    assert tokenizer.encode(pa.array(words)).to_pylist() == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_tokenizer(TOKENIZER_DIR / "word_bpe_49k.json")


def test_edge_case_rows_round_trip(spark, tokenizer, library):
    rows = [*EDGE_CASE_TEXTS, (1, generate_text(1, 100_000))]
    docs_df = with_clashing_columns(make_documents_df(spark, rows), "ids")
    actual = tokenizing.decode_ids(
        tokenizing.encode_texts(docs_df, tokenizer), tokenizer
    ).collect()
    assert [row.ids for row in actual] == expected_ids(
        library, [text for _, text in rows]
    )
    assert [(row.doc_id, row.text) for row in actual] == [
        (i, text or "") for i, text in rows
    ]
    assert all(row.is_lossless for row in actual)
    assert (
        tokenizing.encode_texts(make_documents_df(spark, []), tokenizer).collect() == []
    )


def test_decode_handles_invalid_token_ids(spark, tokenizer, library):
    rng = random.Random(1)
    sequences = [
        [rng.randrange(300) for _ in range(20)] + [50_256, 70_000] for _ in range(50)
    ]
    ids_df = spark.createDataFrame(
        zip([*sequences, None, [None, -1, 64]]), "ids array<int>"
    )
    expected = [*library.decode_batch(sequences, skip_special_tokens=False), "", "a"]
    assert [
        row.text for row in tokenizing.decode_ids(ids_df, tokenizer).collect()
    ] == expected


def test_sample_documents_round_trip(spark, sample_dir, library):
    docs = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    expected = [
        (
            i,
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for (i, text), ids in zip(docs.items(), expected_ids(library, docs.values()))
    ]
    assert sorted(map(tuple, token_round_trip(spark, sample_dir).collect())) == sorted(
        expected
    )
