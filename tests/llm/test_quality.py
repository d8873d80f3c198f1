"""Sharded perplexities match a reference Kneser-Ney model, and quality thresholds are computed per language."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import avg, col

from cellarbook.llm import kneser_ney, queries
from cellarbook.llm.quality import classify_quality, compute_log_perplexities
from tests.builders import table
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)

TRUSTED_TEXTS = [
    *(generate_text(seed, 80) for seed in range(1, 40)),
    "",
    None,
    generate_text(1, 80),
]


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for length in range(order, 0, -1):
            n = Counter(counts.values())
            self.discounts[length - 1] = kneser_ney.estimate_discounts(
                [n[1], n[2], n[3], n[4]]
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.sums = cache(self.sums)

    def ngrams(self, text: str | None) -> list[tuple]:
        words = [*["start"] * (self.order - 1), *(text or "").encode().split(), "end"]
        return list(zip(*(words[offset:] for offset in range(self.order))))

    def sums(self, context: tuple) -> tuple[int, float]:
        counts = self.followers[context].values()
        return sum(counts), sum(
            self.discounts[len(context)][min(count, 3)] for count in counts
        )

    def probability(self, context: tuple, word: object) -> float:
        lower_order_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.followers[()]) + 1)
        )
        total, discount_mass = self.sums(context)
        count = self.followers[context].get(word, 0)
        return (
            (
                count
                - self.discounts[len(context)][min(count, 3)]
                + discount_mass * lower_order_prob
            )
            / total
            if total
            else lower_order_prob
        )

    def log_perplexity(self, text: str | None) -> float:
        counts = Counter(self.ngrams(text))
        return (
            -sum(
                n * math.log(self.probability(ngram[:-1], ngram[-1]))
                for ngram, n in counts.items()
            )
            / counts.total()
        )


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("model"))
    kneser_ney.train(documents(spark, TRUSTED_TEXTS)).save(spark, model_dir)
    return kneser_ney.NgramModel.load(spark, model_dir)


def test_estimate_discounts():
    assert kneser_ney.estimate_discounts([100, 50, 20, 10]) == pytest.approx(
        [0, 0.5, 1.4, 2]
    )
    for degenerate_counts in ([5, 0, 0, 0], [10, 1, 50, 1]):
        assert kneser_ney.estimate_discounts(degenerate_counts) == pytest.approx(
            [0, 0.5, 1, 1.5]
        )


def test_reference_probabilities_sum_to_one():
    reference = ReferenceKneserNeyModel(TRUSTED_TEXTS, 3)
    for context in [("start", "start"), (b"ka", b"ki"), (b"unseen", b"ka")]:
        assert sum(
            reference.probability(context, word)
            for word in [*reference.followers[()], "new"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "spread", "broadcast", "passes"), [(1, 0, 0, 1), (3, 5, 40, 2)]
)
def test_sharded_perplexities_match_reference(spark, order, spread, broadcast, passes):
    texts = [
        TRUSTED_TEXTS[0],
        generate_text(100, 200),
        generate_text(101, 30, "bb"),
        "ka " * 500,
        "ka",
        "",
        None,
    ]
    trained_model = kneser_ney.train(
        documents(spark, TRUSTED_TEXTS),
        order,
        words_per_shard=700,
        spread_contexts=spread,
    )
    assert trained_model.shards == 5
    resharded_model = trained_model.with_shards(2 * order + 1)
    actual = sorted(
        compute_log_perplexities(
            documents(spark, texts), resharded_model, passes, broadcast
        ).collect()
    )
    expected = list(
        map(ReferenceKneserNeyModel(TRUSTED_TEXTS, order).log_perplexity, texts)
    )
    assert [row["log_perplexity"] for row in actual] == pytest.approx(
        expected, abs=1e-4
    )
    assert [row["n_words"] for row in actual] == [80, 200, 30, 500, 1, 0, 0]


def test_threshold_is_computed_per_language(spark, model):
    rows = [
        (seed, generate_text(100, 50) + " junk" * 9 * (seed % 10), "aa")
        for seed in range(100, 110)
    ]
    rows += [
        (seed, "junk " * 300 + "ka " * 30 * (9 - seed % 10), "bb")
        for seed in range(110, 120)
    ]
    rows += [(seed, "all tie", None) for seed in range(120, 130)]
    classified = classify_quality(
        table(spark, DOCUMENT_SCHEMA, rows), model, kept_share=0.8
    ).collect()
    assert sorted(row["doc_id"] for row in classified if not row["keep"]) == [
        108,
        109,
        118,
        119,
    ]
    assert all(
        row["keep"] == (row["perplexity"] <= row["threshold"]) for row in classified
    )


def test_heavily_duplicated_text_matches_reference_score(spark, model):
    spam = "buy ka now buy ki now"
    scores_df = compute_log_perplexities(
        documents(spark, [spam] * 5000), model, broadcast_ngrams=20
    )
    expected = ReferenceKneserNeyModel(TRUSTED_TEXTS, model.order).log_perplexity(spam)
    assert scores_df.groupBy("log_perplexity").count().collect() == [
        (pytest.approx(expected, abs=1e-4), 5000)
    ]


def test_edge_case_rows(spark, model):
    classified = classify_quality(make_edge_case_documents(spark), model, 1.0).collect()
    reference = ReferenceKneserNeyModel(TRUSTED_TEXTS, model.order)
    assert sorted(
        row["doc_id"]
        for row in classified
        if not row["keep"] and row["perplexity"] is None
    ) == [1, 2, 3]
    expected = sorted(
        reference.log_perplexity(text) for _, text, _ in EDGE_CASE_ROWS[3:]
    )
    assert sorted(
        math.log(row["perplexity"]) for row in classified if row["keep"]
    ) == pytest.approx(expected, abs=1e-4)
    assert not classify_quality(make_edge_case_documents(spark, []), model).collect()


def test_empty_training_set_keeps_all_non_blank_documents(spark):
    classified_df = classify_quality(
        documents(spark, ["a b", "c"]),
        kneser_ney.train(make_edge_case_documents(spark, [])),
    )
    assert [(row["perplexity"], row["keep"]) for row in classified_df.collect()] == [
        (1.0, True)
    ] * 2


def test_drops_low_quality_documents_in_sample(spark, sample):
    labels_df = queries.read_corpus_table(spark, sample, "labels")
    classified_df = queries.document_quality(spark, sample).join(
        labels_df, "doc_id", "left"
    )
    keep_rates = dict(
        classified_df.groupBy("quality").agg(avg(col("keep").cast("int"))).collect()
    )
    assert classified_df.count() == 1000
    assert keep_rates[1] == 1 and keep_rates[None] > 0.85 and keep_rates[0] < 0.4
