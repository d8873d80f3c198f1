"""Test toxicity features against hand-computed values and scores on held-out texts. The insults here are synthetic."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from cellarbook.llm import queries
from cellarbook.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from cellarbook.llm.toxicity_features import FEATURES, with_features
from tests.builders import table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def remark(seed: int) -> str:
    """Generate a comment, inserting variants of a synthetic insult when the seed is a multiple of 5."""
    insult = f" you zorblag{'aeiou'[seed // 5 % 5]} zorblag " if seed % 5 == 0 else " "
    return generate_text(seed, 20) + insult + generate_text(-seed - 1000, 20)


@pytest.fixture(scope="module")
def model(spark):
    rows = [*((seed, remark(seed), None) for seed in range(100, 400)), *EDGE_CASE_ROWS]
    labels = [
        *((seed, int(seed % 5 == 0)) for seed in range(100, 400)),
        (1, 0),
        (5, 0),
        (5, 0),
        (2, None),
        (None, 1),
    ]
    return fit_toxicity_model(
        make_edge_case_documents(spark, rows),
        table(spark, LABEL_SCHEMA, labels),
        trees=5,
    )


def test_features_match_hand_computed_values(spark):
    docs_df = documents(spark, ["YOU are an id1ot, grumblers!", None])
    features, null_text_features = (
        row["features"]
        for row in with_features(docs_df, {"idiot": 3, "grumbl-": 1}).collect()
    )
    assert dict(zip(FEATURES, features, strict=True)) == pytest.approx(
        {
            "weak_density": 2 / 5,
            "fair_density": 1 / 5,
            "strong_density": 1 / 5,
            "second_person_rate": 1 / 5,
            "shouted_word_rate": 1 / 5,
            "obfuscated_word_rate": 1 / 5,
            "strong_hits": 1,
            "most_hits_in_a_passage": 1,
            "addressed_hit_rate": 1 / 5,
            "second_person_closeness": 1 / 3,
            "capital_rate": 3 / 21,
            "punctuation_rate": 2 / 28,
            "exclamation_rate": 1 / 28,
        }
    )
    assert not any(null_text_features)


def test_detects_unseen_and_obfuscated_variants_of_learned_insult(spark, model):
    variant_texts = [
        remark(500).replace("zorblag", variant)
        for variant in ("Z0RBLAG", "zorrrrblag", "zorblagging")
    ]
    scored = score_toxicity(
        documents(spark, [*map(remark, range(500, 600)), *variant_texts]), model
    ).collect()
    assert [row["doc_id"] for row in scored if row["score"] >= 0.7] == [
        *range(0, 100, 5),
        100,
        101,
        102,
    ]
    assert list(model.calibration.predictions) == sorted(model.calibration.predictions)


def test_edge_case_rows_with_reloaded_model(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    scored_df = score_toxicity(
        make_edge_case_documents(spark), ToxicityModel.load(spark, str(tmp_path))
    )
    scores = [row["score"] for row in scored_df.collect()]
    assert scores == [
        row["score"]
        for row in score_toxicity(make_edge_case_documents(spark), model).collect()
    ]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.5 for score in scores
    )
    assert scores[0] == scores[1] and scores[4] == scores[5] == scores[6]
    assert_columns_preserved(scored_df, "score")
    assert not score_toxicity(make_edge_case_documents(spark, []), model).collect()


@pytest.mark.parametrize(
    ("labels", "prior"),
    [([], 1 / 2), ([(0, 0), (1, 0), (9, 1)], 1 / 4), ([(0, 1)], 2 / 3)],
)
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, labels, prior):
    docs_df = documents(spark, ["a", "b"])
    scored_df = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, table(spark, LABEL_SCHEMA, labels))
    )
    assert [row["score"] for row in scored_df.collect()] == [prior] * 2


def test_fits_with_one_example_per_class(spark):
    docs_df = documents(spark, ["a", "b"])
    scored_df = score_toxicity(
        docs_df,
        fit_toxicity_model(
            docs_df, table(spark, LABEL_SCHEMA, [(0, 0), (1, 1)]), trees=2
        ),
    )
    assert all(0 <= row["score"] <= 1 for row in scored_df.collect())


def test_held_out_accuracy_on_sample(spark, sample):
    labels = dict(
        queries.read_corpus_table(spark, sample, "labels")
        .select("doc_id", "toxic")
        .collect()
    )
    rows = queries.toxicity_scores(spark, sample).collect()
    assert len(rows) == 1000 and all(
        row["predicted"] == (row["score"] >= 0.7) for row in rows
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in rows
    )
    non_toxic_scores, toxic_scores = (
        np.array(
            [
                row["score"]
                for row in rows
                if row["held_out"] and labels.get(row["doc_id"]) == label
            ]
        )
        for label in (0, 1)
    )
    assert (
        np.mean(toxic_scores >= 0.7) >= 0.6 and np.mean(non_toxic_scores >= 0.7) <= 0.02
    )
