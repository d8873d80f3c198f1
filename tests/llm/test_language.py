"""Test language identification against a reference kernel implementation and on held-out texts."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from cellarbook.llm import queries
from cellarbook.llm.language import (
    LanguageModel,
    CharNgramHasher,
    drop_unidentified,
    fit_language_model,
    identify_language,
)
from tests.builders import table
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    SYLLABLES,
    assert_columns_preserved,
    make_edge_case_documents,
    generate_text,
)

TRAINING_ROWS = [
    (seed, generate_text(seed, 5 + seed, lang), lang)
    for seed in range(60)
    for lang in SYLLABLES
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_edge_case_documents(spark, [*TRAINING_ROWS, *EDGE_CASE_ROWS]), landmarks=30
    )


def test_matches_kernel_ridge_regression_when_all_rows_are_landmarks(spark):
    def extract_ngrams(text: str) -> set[str]:
        return {
            f" {text} "[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) + 3 - n)
        }

    def compute_kernel(left: list[str], right: list[str]) -> np.ndarray:
        pairs = [[(extract_ngrams(a), extract_ngrams(b)) for b in right] for a in left]
        return np.array(
            [[len(a & b) / np.sqrt(len(a) * len(b)) for a, b in row] for row in pairs]
        )

    rows = TRAINING_ROWS[:12]
    test_texts = [
        generate_text(99, 4, "aa") + " " + generate_text(99, 3, "bb"),
        generate_text(98, 2, "cc"),
    ]
    fitted_model = fit_language_model(
        table(spark, DOCUMENT_SCHEMA, rows),
        ridge=0.5,
        spectrum=CharNgramHasher(longest=3, bits=22),
    )
    train_texts = [row[1] for row in rows]
    targets = [[row[2] == lang for lang in SYLLABLES] for row in rows]
    expected_scores = compute_kernel(test_texts, train_texts) @ np.linalg.solve(
        compute_kernel(train_texts, train_texts) + 0.5 * np.eye(len(rows)), targets
    )
    languages, scores = fitted_model.predictor()([text.encode() for text in test_texts])
    assert languages == [
        list(SYLLABLES)[index] for index in expected_scores.argmax(axis=1)
    ]
    assert scores == pytest.approx(expected_scores.max(axis=1), abs=1e-4)


def test_prediction_uses_full_text_and_ignores_case_and_punctuation(model):
    text = generate_text(100, 30, "cc")
    noisy_text = "1, " * 100_000 + text.upper().replace(" ", "!! ")
    languages, scores = model.predictor()([text.encode(), noisy_text.encode()])
    assert languages == ["cc", "cc"] and scores[0] == pytest.approx(scores[1])


def test_reloaded_model_handles_edge_case_rows(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model.json")
    result = identify_language(
        make_edge_case_documents(spark),
        LanguageModel.load(spark, f"{tmp_path}/model.json"),
    )
    expected = [*["und"] * 4, *["aa"] * 3, "bb", "cc"]
    rows = result.collect()
    assert [row["lang_pred"] for row in rows[:9]] == expected and rows[-1][
        "lang_pred"
    ] == "aa"
    assert all(0 <= row["score"] <= (row["lang_pred"] != "und") for row in rows)
    assert_columns_preserved(result, "lang_pred", "score")
    assert not identify_language(make_edge_case_documents(spark, []), model).collect()


def test_texts_without_letters_or_in_unknown_scripts_are_dropped(spark, model):
    result = drop_unidentified(
        make_edge_case_documents(
            spark,
            [*EDGE_CASE_ROWS[:9], (20, "これは別の言語で書かれた文章です" * 9, "aa")],
        ),
        model,
    )
    assert_same_rows(result.select("doc_id", "text", "lang"), EDGE_CASE_ROWS[4:9])
    assert_columns_preserved(result)


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:4]])
def test_fit_without_usable_training_data(spark, rows):
    empty_model = fit_language_model(make_edge_case_documents(spark, rows))
    predictions = identify_language(make_edge_case_documents(spark), empty_model)
    assert_same_rows(
        predictions.select("lang_pred", "score").distinct(), [("und", 0.0)]
    )
    assert (
        drop_unidentified(make_edge_case_documents(spark), empty_model).count()
        == len(EDGE_CASE_ROWS) - 4
    )


def test_fit_ignores_ids_row_order_and_duplicates(spark):
    reversed_rows = [(7, text, lang) for _, text, lang in reversed(TRAINING_ROWS)]
    first_model, second_model = (
        fit_language_model(table(spark, DOCUMENT_SCHEMA, rows), landmarks=9)
        for rows in (TRAINING_ROWS, reversed_rows * 2)
    )
    assert np.allclose(first_model.weights, second_model.weights, atol=1e-5)


def test_held_out_accuracy_on_sample_corpus(spark, sample):
    result = queries.document_languages(spark, sample).join(
        queries.read_corpus_table(spark, sample, "documents"), "doc_id"
    )
    rows = result.select(
        "doc_id", "held_out", col("lang") == col("lang_pred")
    ).collect()
    assert len(rows) == 1000 and all(
        row[1] == (zlib.crc32(str(row[0]).encode()) % 5 == 0) for row in rows
    )
    assert np.mean([row[2] for row in rows if row["held_out"]]) > 0.98
