"""Tests for joins, ranking, connected components, fuzzy matching, row replication and struct flattening."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cellarbook.operators import joins
from cellarbook.operators.components import connected_components
from cellarbook.operators.copies import repeat_rows
from cellarbook.operators.joins import (
    MAX_BROADCAST_KEYS,
    broadcast_if_small,
    prune_history,
    splittable_join,
)
from cellarbook.operators.nested import flatten
from cellarbook.operators.ranking import top_n_rows, rank_all
from cellarbook.operators.spelling import match_within_one_edit
from tests.builders import table
from tests.comparison import assert_same_rows


def test_skew_join_splits_hot_key_between_two_aggregations(spark, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed = spark.range(0, 100_000, 1, 8).withColumn(
        "key", when(col("id") < 100, col("id")).otherwise(0)
    )
    totals = (
        splittable_join(skewed, skewed.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.sum(col("id") * col("count")))
    )
    assert len(totals.collect()) == 100
    totals.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("max_bytes", "strategy"), [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_broadcasts_only_when_measured_size_is_within_threshold(
    spark, monkeypatch, capsys, max_bytes, strategy
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
    joined = splittable_join(
        spark.range(1000), broadcast_if_small(spark.range(100)), ["id"]
    )
    joined.explain()
    assert strategy in capsys.readouterr().out
    assert joined.count() == 100


def test_history_is_pruned_only_when_batch_is_broadcastable(spark):
    history = spark.range(100)
    batch = spark.range(98, 103)
    assert_same_rows(prune_history(history, batch, 5, ["id"]), [(98,), (99,)])
    assert prune_history(history, batch, MAX_BROADCAST_KEYS + 1, ["id"]) is history


def test_ranking_when_most_rows_tie_on_first_sort_key(spark, tiny_slices):
    rows = [(f"n{i:03}", float(max(0, i - 150))) for i in range(200)]
    expected = [
        (rank, *row)
        for rank, row in enumerate(sorted(rows, key=lambda row: (-row[1], row[0])), 1)
    ]
    scores = table(spark, "name string, score double", rows)
    sort_keys = [-col("score"), col("name")]
    assert_same_rows(rank_all(scores, sort_keys), expected)
    assert_same_rows(top_n_rows(scores, sort_keys, 3), expected[:3])


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(3).sample(range(100), 100)
    edges = [
        *itertools.pairwise(path_nodes),
        *((200, leaf) for leaf in range(201, 300)),
        (400, 401),
        (401, 402),
        (402, 400),
        (401, 400),
        (500, 500),
    ]
    component_stats = (
        connected_components(table(spark, "a int, b int", edges))
        .groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
    )
    assert_same_rows(
        component_stats.drop("component"),
        [(0, 99, 100), (200, 299, 100), (400, 402, 3)],
    )


def test_matches_all_words_within_edit_distance_one(spark):
    alphabet = "a 🍷"
    words = [
        "".join(word)
        for length in range(5)
        for word in itertools.product(alphabet, repeat=length)
    ]
    entries = [word for word in words if len(word) < 4]

    def generate_edit_variants(word: str) -> set[str]:
        return {
            word[:position] + inserted + word[position + n_deleted :]
            for position in range(len(word) + 1)
            for inserted in ["", *alphabet]
            for n_deleted in (0, 1)
        }

    matches = match_within_one_edit(
        table(spark, "word string", zip(words)),
        table(spark, "entry string", zip(entries)),
    )
    assert_same_rows(
        matches,
        [
            (word, entry, int(word != entry))
            for word in words
            for entry in generate_edit_variants(word) & set(entries)
        ],
    )


def test_rows_are_repeated_across_chunk_boundaries(spark):
    counts = [0, 1, 4, 5, 8, 11]
    repeated = repeat_rows(
        table(spark, "name bigint, n bigint", zip(counts, counts)), "n", chunk=4
    )
    assert_same_rows(repeated, [(count,) for count in counts for _ in range(count)])


def test_flatten_preserves_arrays_and_dotted_column_names(spark):
    nested = table(
        spark,
        "`a.b` struct<c: struct<`d.e`: int>, f: array<int>>",
        [({"c": {"d.e": 1}, "f": [2]},), (None,)],
    )
    flat = flatten(nested)
    assert flat.columns == ["a.b_c_d.e", "a.b_f"]
    assert_same_rows(flat, [(1, [2]), (None, None)])
