"""Tests that running aggregates are exact across slice boundaries and that hot keys are split into small slices."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from cellarbook.operators.series import (
    SLICE,
    Series,
    running_max,
    running_min,
    running_sum,
)
from tests.builders import table
from tests.comparison import assert_same_rows

SCHEMA = "key string, time bigint, value bigint"
KEYS = ["hot"] * 6 + [None] * 3 + ["", "a", "z", "é"]


def generate_random_rows(times: list[int | None]) -> list[tuple]:
    rng = random.Random(7)
    return [
        (rng.choice(KEYS), time, rng.choice([None, *range(-5, 9)])) for time in times
    ]


def compute_window_aggregate(
    agg_func, rows: list[tuple], current_row: tuple, in_frame
) -> int | None:
    def to_sort_key(time: int | None) -> int:
        return -1 if time is None else time

    values = [
        value
        for key, time, value in rows
        if key == current_row[0]
        and value is not None
        and in_frame(to_sort_key(time), to_sort_key(current_row[1]))
    ]
    return agg_func(values) if values else None


def test_forward_and_backward_aggregates_match_brute_force(spark, tiny_slices):
    rows = generate_random_rows([None, *range(300)])
    series = Series.of(table(spark, SCHEMA, rows), ["key"], ["time"])
    result = series.running(
        so_far=running_sum("value"),
        best_before=running_max("value", exclusive=True),
        least_after=running_min("value", backward=True, exclusive=True),
    )
    aggregates = [(sum, int.__le__), (max, int.__lt__), (min, int.__gt__)]
    assert series.has_hot_key
    assert_same_rows(
        result.rows,
        [
            (
                *row,
                *(
                    compute_window_aggregate(agg_func, rows, row, in_frame)
                    for agg_func, in_frame in aggregates
                ),
            )
            for row in rows
        ],
    )


def test_running_sums_handle_many_tied_timestamps(spark, tiny_slices):
    rows = generate_random_rows([50] * 200 + [None] * 60 + list(range(100)))
    series = Series.of(table(spark, SCHEMA, rows), ["key"], ["time"])
    result = series.running(
        so_far=running_sum("value"), rest=running_sum("value", backward=True)
    )
    assert series.has_hot_key
    assert_same_rows(
        result.rows,
        [
            (
                *row,
                compute_window_aggregate(sum, rows, row, int.__le__),
                compute_window_aggregate(sum, rows, row, int.__ge__),
            )
            for row in rows
        ],
    )


def test_running_aggregates_can_be_chained(spark, tiny_slices):
    series = Series.of(spark.range(200), [], ["id"]).running(total=running_sum("id"))
    result_df = (
        series.where(col("total") % 2 == 1).running(number=running_sum(lit(1))).rows
    )
    odd_totals = [(n, n * (n + 1) // 2) for n in range(200) if n * (n + 1) // 2 % 2]
    assert_same_rows(
        result_df, [(*row, row_number) for row_number, row in enumerate(odd_totals, 1)]
    )


def test_hot_key_in_narrow_time_range_is_split_across_slices(spark, tiny_slices):
    is_hot = col("id") < 10_000
    skewed_df = spark.range(30_000).select(
        when(is_hot, -1).otherwise(col("id")).alias("key"),
        when(is_hot, col("id")).otherwise(col("id") * 10**9).alias("time"),
    )
    series = Series.of(skewed_df, ["key"], ["time"])
    assert (
        series.sliced.groupBy(*series.slice_columns)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 30_000 / 20
    )
    assert series.sliced.where((col("key") >= 0) & (col(SLICE) != 0)).isEmpty()


def test_duplicate_rows_are_split_across_slices(spark, tiny_slices):
    time = when(col("id") % 3 == 0, 5).otherwise(col("id"))
    series = Series.of(
        spark.range(0, 30_000, 1, 16).select(time.alias("time")), [], ["time"]
    )
    assert (
        series.sliced.groupBy(*series.slice_columns)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 30_000 / 20
    )
    running_counts_df = series.running(so_far=running_sum(lit(1))).rows
    assert_same_rows(
        running_counts_df.where(col("time") == 5).groupBy("so_far").count(),
        [(10_004, 10_001)],
    )


def test_chained_aggregates_shuffle_rows_once(spark, tiny_slices, capsys):
    series = Series.of(spark.range(1000), [], ["id"]).running(total=running_sum("id"))
    series.running(rest=running_max("total", backward=True)).rows.explain()
    main_branch = capsys.readouterr().out.partition("Scan ExistingRDD")[0]
    assert (main_branch.count("Window"), main_branch.count("Exchange")) == (2, 1)


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_empty_input_returns_no_rows(spark, keys):
    assert (
        Series.of(table(spark, SCHEMA, []), keys, ["time"])
        .running(total=running_sum("value"))
        .rows.isEmpty()
    )
