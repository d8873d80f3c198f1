"""Test that each corpus pipeline stage takes effect and clean documents are preserved. The credential is fake."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.builders import table
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_edge_case_documents,
    generate_text,
)

BENCHMARK_TEXT = generate_text(900, 25)
CLEAN_DOCUMENTS = [
    (seed, generate_text(seed, 120, lang), lang)
    for seed, lang in enumerate(["aa", "bb", "cc"] * 10, 100)
]


@pytest.fixture
def corpus_of(spark, tmp_path):
    def write_corpus(rows: list[tuple]) -> str:
        documents = make_edge_case_documents(spark, rows).withColumn(
            "n_chars", length("text")
        )
        documents.write.parquet(f"{tmp_path}/documents.parquet")
        table(spark, "item_id long, text string", [(1, BENCHMARK_TEXT)]).write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_corpus


def test_each_stage_drops_expected_documents(
    spark, corpus_of, tmp_path, tiktoken_encoding
):
    dirty_rows = [
        (200, CLEAN_DOCUMENTS[0][1], "aa"),
        (201, EDGE_CASE_ROWS[-1][1] + " and a little more", "aa"),
        (
            202,
            f"{generate_text(202, 50)}. {BENCHMARK_TEXT.title()}, {generate_text(203, 50)}",
            "aa",
        ),
        (203, f"{generate_text(204, 80)} password = made-up-1", "aa"),
    ]
    corpus_dir = corpus_of([*CLEAN_DOCUMENTS, *EDGE_CASE_ROWS, *dirty_rows])
    result = corpus_pipeline.run(spark, corpus_dir, f"{tmp_path}/out")

    stage_input = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [[1, 2, 3, 4], [5, 5, 200, 201], [202], []]
    ):
        stage_output = spark.read.parquet(f"{tmp_path}/out/{name}")
        assert stage_output.dtypes == stage_input.dtypes
        assert_same_rows(
            stage_input.select("doc_id").exceptAll(stage_output.select("doc_id")),
            [(doc_id,) for doc_id in dropped_ids],
        )
        stage_input = stage_output

    retained_rows = [
        *CLEAN_DOCUMENTS,
        *EDGE_CASE_ROWS[6:],
        (203, f"{generate_text(204, 80)} password = [SECRET]", "aa"),
    ]
    expected = [
        (doc_id, len(text), tiktoken_encoding.encode_ordinary(text))
        for doc_id, text, _ in retained_rows
    ]
    assert_same_rows(result.select("doc_id", "n_chars", "token_ids"), expected)
    assert_columns_preserved(result, "token_ids", "n_tokens")


def test_empty_corpus_produces_empty_output(spark, corpus_of):
    assert not corpus_pipeline.run(spark, corpus_of([])).collect()
