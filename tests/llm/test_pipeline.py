import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_documents_df,
    with_clashing_columns,
)

BENCHMARK_ITEM = generate_text(999, 30)


def documents(spark, rows):
    metadata = {"lang": F.lit("pt"), "source": F.lit(None).cast("string")}
    return make_documents_df(spark, rows).withColumns(
        metadata | {"n_chars": F.length("text").cast("long")}
    )


@pytest.fixture
def folder(spark, tmp_path) -> str:
    items_df = make_documents_df(spark, [(1, BENCHMARK_ITEM)]).toDF("item_id", "text")
    items_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_applies_all_stages(spark, folder, tokenizer):
    clean_texts = {i: generate_text(i, 200) for i in range(60)} | {
        60: generate_text(60, 20_000)
    }
    dirty_rows = [
        (100, generate_text(100, 200).replace(" ", "$$$ ")),
        (101, clean_texts[1]),
        (2, clean_texts[2]),
        (102, f"{clean_texts[60]} Fim."),
        (103, f"{generate_text(103, 200)} {BENCHMARK_ITEM}"),
        # Dummy password for testing redaction.
        (104, f"{generate_text(104, 200)} password=not-a-real-one"),
    ]
    docs_df = documents(spark, [*clean_texts.items(), *dirty_rows, *EDGE_CASE_TEXTS])
    docs_df.write.parquet(f"{folder}/documents.parquet")
    actual = corpus_pipeline.run(spark, folder).orderBy("doc_id").collect()
    decoded = (
        tokenizer.decode(pa.array([row.ids for row in actual]))
        .cast("string")
        .to_pylist()
    )
    expected = [
        *clean_texts.items(),
        (104, f"{generate_text(104, 200)} password=[SECRET]"),
    ]
    assert list(zip((row.doc_id for row in actual), decoded)) == expected
    assert [row.n_chars for row in actual] == list(map(len, decoded))


@pytest.mark.parametrize("position, n_rows", list(enumerate([0, 6, 10, 10, 10])))
def test_each_stage_handles_edge_cases_and_empty_input(spark, folder, position, n_rows):
    _, stage = corpus_pipeline.STAGES[position]
    docs_df = with_clashing_columns(
        documents(spark, EDGE_CASE_TEXTS), "kept", "fingerprint", "ids", "place"
    )
    result_df = stage(spark, docs_df, folder)
    assert len(result_df.collect()) == n_rows
    assert result_df.dtypes == docs_df.dtypes or stage is corpus_pipeline.tokenize
    assert stage(spark, docs_df.limit(0), folder).collect() == []
