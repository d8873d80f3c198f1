"""The Voronoi join returns the same top-k results as a brute-force search."""

from __future__ import annotations

import math
from operator import mul

import numpy as np
import pytest

from cellarbook.llm import queries, search
from cellarbook.llm.statements import NEAREST_VECTORS_SQL
from tests.builders import table
from tests.comparison import assert_matches_sql, assert_same_rows

INTEGER_EMBEDDING_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(
    query_rows: list[tuple], corpus_rows: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        scored = [
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in corpus_rows
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return results


def test_clustered_search_is_exact_with_low_replication(spark, monkeypatch):
    rng = np.random.default_rng(1)
    centroids = 1000 * np.vstack([np.eye(6), -np.eye(6)])
    rows = list(
        enumerate(
            (centroids.repeat(100, axis=0) + rng.normal(0, 4, (1200, 6)))
            .astype(int)
            .tolist()
        )
    )
    original_tiled, tiled_dfs = search._tiled, []
    monkeypatch.setattr(
        search,
        "_tiled",
        lambda *args: tiled_dfs.extend(original_tiled(*args)) or tiled_dfs,
    )

    result_df = search.top_k_inner_products(
        table(spark, INTEGER_EMBEDDING_SCHEMA, rows[::3]),
        table(spark, INTEGER_EMBEDDING_SCHEMA, rows),
        5,
        40,
    )
    assert_same_rows(result_df, brute_force_top_k(rows[::3], rows, 5))
    num_groups = len(rows[::3]) // 40
    assert tiled_dfs[1].count() < 0.4 * num_groups * len(rows)


def test_handles_skew_ties_and_widely_varying_norms(spark, monkeypatch):
    rng = np.random.default_rng(2)
    random_vectors = rng.integers(-3, 4, (400, 3)) * rng.choice([1, 1, 50], (400, 1))
    rows = list(enumerate([[0, 0, 0], *random_vectors.tolist(), *[[90, 90, 0]] * 300]))
    original_tiled, tiled_dfs = search._tiled, []
    monkeypatch.setattr(
        search,
        "_tiled",
        lambda *args: tiled_dfs.extend(original_tiled(*args)) or tiled_dfs,
    )

    result_df = search.top_k_inner_products(
        table(spark, INTEGER_EMBEDDING_SCHEMA, rows[::4]),
        table(spark, INTEGER_EMBEDDING_SCHEMA, rows),
        7,
        50,
    )
    assert_same_rows(result_df, brute_force_top_k(rows[::4], rows, 7))
    assert all(
        row["count"] < 100
        for df in tiled_dfs
        for row in df.groupBy("group", "block").count().collect()
    )


def test_edge_case_vectors(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [0.5]),
        (3, []),
        (4, [2.0, -1.0, 7.0]),
        (-5, [1.0, 2.0]),
    ]
    ignored_rows = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (None, [9.0]),
        valid_rows[0],
        (4, [0.0]),
    ]
    df = table(spark, "vec_id long, embedding array<double>", valid_rows + ignored_rows)
    df = df.selectExpr(
        "*",
        *(
            f"'own' AS {name}"
            for name in ("score", "rank", "query_id", "cell", "block")
        ),
    )
    assert_same_rows(
        search.top_k_inner_products(df, df, 20),
        brute_force_top_k(valid_rows, valid_rows, 20),
    )
    for query_df, corpus_df in [(df.limit(0), df), (df, df.limit(0))]:
        assert not search.top_k_inner_products(query_df, corpus_df, 3).collect()
    with pytest.raises(ValueError, match="at least 1"):
        search.top_k_inner_products(df, df, 0)


def test_scores_beyond_double_precision(spark):
    rows = [(0, [2**30, 1]), (1, [2**30, 1]), (2, [2**30, 2]), (3, [2**60, 0])]
    result_df = search.top_k_inner_products(
        table(spark, INTEGER_EMBEDDING_SCHEMA, rows[:1]),
        table(spark, INTEGER_EMBEDDING_SCHEMA, rows),
        3,
    )
    assert_same_rows(
        result_df, [(0, 1, 3, 2**63 - 1), (0, 2, 2, 2**60 + 2), (0, 3, 1, 2**60 + 1)]
    )


def test_nearest_vectors_match_sql_on_sample(spark, sample):
    assert_matches_sql(
        queries.nearest_vectors(spark, sample), sample, NEAREST_VECTORS_SQL
    )
