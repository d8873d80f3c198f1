"""Test the prefix-filtered join against a brute-force n-gram comparison."""

from __future__ import annotations

import random
import re

import pytest

from cellarbook.llm import queries
from cellarbook.llm.decontamination import drop_contaminated, find_contamination
from cellarbook.llm.statements import BENCHMARK_OVERLAP_SQL
from cellarbook.operators import joins
from tests.builders import table
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_overlap(
    text: str | None, items: list[tuple], window_words: int
) -> tuple[int, int, list[int]]:
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        length = min(window_words, len(item_words))
        ngrams = {
            item_words[start : start + length]
            for start in range(len(item_words) - length + 1)
            if item_words
        }
        for start in range(len(words)):
            if words[start : start + length] in ngrams:
                matched_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_matches_brute_force_on_small_vocabulary(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(3)

    def make_random_text(n_words: int) -> str:
        return "".join(
            rng.choice("aAbéÉ7") + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(n_words)
        )

    items = [(item_id, make_random_text(rng.randrange(2, 12))) for item_id in range(40)]
    items += [(None, "a a a"), (1, items[2][1]), (50, "Rare"), (51, None), (52, "...")]
    texts = [
        *(make_random_text(rng.randrange(40)) for _ in range(150)),
        "rare",
        "rarely a RARE",
    ]
    result = find_contamination(
        documents(spark, texts), table(spark, BENCHMARK_SCHEMA, items), window_words=5
    )
    expected = [
        (doc_id, *brute_force_overlap(text, items, 5))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(result.select("doc_id", "n_words", "n_hit", "item_ids"), expected)


def test_passages_require_ten_consecutive_words(spark):
    item_text = "a b c d e f g h i j k l"
    texts = [
        f"x {item_text.upper()}! y {item_text[:19]}",
        item_text[:17],
        "b a c d e f g h i j",
    ]
    rows = (
        find_contamination(
            documents(spark, texts), table(spark, BENCHMARK_SCHEMA, [(7, item_text)])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [list(map(tuple, row["passages"])) for row in rows] == [
        [(1, 13), (14, 24)],
        [],
        [],
    ]


def test_handles_edge_case_rows(spark):
    items = [(1, LONG_TEXT[-200:]), (2, EDGE_CASE_ROWS[7][1]), (3, "12 34")]
    benchmark = table(spark, BENCHMARK_SCHEMA, items).selectExpr(
        "*", "'own' AS words", "'own' AS doc_id"
    )
    expected = [
        (doc_id, *brute_force_overlap(text, items, 10))
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    result = find_contamination(make_edge_case_documents(spark), benchmark)
    assert_same_rows(result.select("doc_id", "n_words", "n_hit", "item_ids"), expected)

    clean_docs = drop_contaminated(make_edge_case_documents(spark), benchmark)
    assert_same_rows(
        clean_docs.select("doc_id", "text", "lang"),
        [EDGE_CASE_ROWS[index] for index in (0, 1, 2, 4, 5, 6, 8, 9)],
    )
    assert_columns_preserved(clean_docs)


def test_preserves_duplicate_rows(spark):
    duplicates = spark.range(3000).selectExpr("1L AS doc_id", "'a b c d' AS text")
    result = find_contamination(
        duplicates, table(spark, BENCHMARK_SCHEMA, [(1, "a"), (2, "a b"), (3, "a b c")])
    )
    assert_same_rows(
        result.groupBy("doc_id", "n_hit", "item_ids").count(), [(1, 3, [1, 2, 3], 3000)]
    )


def test_handles_empty_tables(spark):
    assert not find_contamination(
        make_edge_case_documents(spark, []), table(spark, BENCHMARK_SCHEMA, [(1, "a")])
    ).collect()
    assert (
        drop_contaminated(
            documents(spark, ["a", None]), table(spark, BENCHMARK_SCHEMA, [])
        ).count()
        == 2
    )


def test_sample_overlap_matches_sql_without_python_udfs_or_cross_joins(
    spark, sample, capsys
):
    overlap = queries.benchmark_overlap(spark, sample)
    assert_matches_sql(overlap, sample, BENCHMARK_OVERLAP_SQL)
    overlap.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
