"""Tests that validate sketches and samples against exact results."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, format_string, lit, when

from cellarbook.gateway import queries as gateway
from cellarbook.gateway.sketches import estimate_top_skus
from cellarbook.specifications import build_specification_query
from cellarbook.trades import queries as trades
from cellarbook.trades.audit import draw_audit_sample
from tests.comparison import assert_same_rows, open_archive


@pytest.fixture(params=["odd", "sample"])
def folder(request, odd_archive, archives) -> str:
    return odd_archive if request.param == "odd" else str(archives / "sf0.1")


def query_exact_rows(folder: str, sql: str) -> list[dict]:
    with open_archive(folder) as connection:
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def format_quarter(row: dict) -> str:
    return f"{row['timestamp'].year}Q{(row['timestamp'].month + 2) // 3}"


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    def group_by_period(rows: list[dict], column: str) -> dict[str, list]:
        values = defaultdict(list)
        for row in rows:
            for period in (
                (f"{row['timestamp']:%Y-%m}", format_quarter(row), "all")
                if row["timestamp"]
                else ()
            ):
                values[period].append(row[column])
        return values

    traces = group_by_period(
        query_exact_rows(folder, "SELECT ts AS timestamp, trace_id FROM log_messages"),
        "trace_id",
    )
    skus = group_by_period(
        query_exact_rows(folder, build_specification_query("readable_orders")), "sku"
    )
    estimates = gateway.approx_distinct_traces(spark, folder).collect()
    assert {row.period: row.n_messages for row in estimates} == {
        period: len(values) for period, values in traces.items()
    }
    for row in estimates:
        assert row.approx_traces == pytest.approx(
            len(set(traces[row.period]) - {None}), rel=0.05, abs=2
        )
        assert row.approx_skus == pytest.approx(
            len(set(skus[row.period])), rel=0.05, abs=2
        )


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    trade_values = defaultdict(list)
    for row in query_exact_rows(
        folder,
        build_specification_query("priced_trades")
        + " WHERE market_price > 0 ORDER BY abs(transaction_value)",
    ):
        trade_values[format_quarter(row), row["action"]].append(
            abs(row["transaction_value"])
        )
    estimates = trades.approx_trade_value_quantiles(spark, folder).collect()
    assert {(row.quarter, row.action): row.n_trades for row in estimates} == {
        group: len(values) for group, values in trade_values.items()
    }
    for row in estimates:
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            low = max(1, math.floor((quantile - 0.005) * row.n_trades))
            high = math.ceil((quantile + 0.005) * row.n_trades)
            assert estimate in trade_values[row.quarter, row.action][low - 1 : high]


def test_heavy_hitters_are_exact_with_enough_counters(spark, folder):
    counts = Counter(
        row["sku"]
        for row in query_exact_rows(
            folder, build_specification_query("readable_orders")
        )
    )
    top_skus = sorted(
        counts.items(), key=lambda sku_count: (-sku_count[1], sku_count[0])
    )[:20]
    assert_same_rows(
        gateway.approx_heavy_skus(spark, folder),
        [
            (rank, *sku_count, counts.total())
            for rank, sku_count in enumerate(top_skus, 1)
        ],
    )


def test_heavy_hitters_return_full_top_n_with_uniform_tail(spark):
    sku = when(col("id") < 10_000, "HOT").otherwise(col("id").cast("string"))
    orders = spark.range(30_000).select(
        lit("ORDER").alias("message_type"),
        format_string("buy %s 1", sku).alias("details"),
    )
    first, *rest = sorted(estimate_top_skus(orders, counters=40).collect())
    assert (first.sku, first.approx_orders) == ("HOT", pytest.approx(10_000, abs=15))
    assert len({row.sku for row in rest}) == 19 and all(
        row.approx_orders <= 15 for row in rest
    )


def test_audit_sample_is_stratified_uniform_and_deterministic(spark, folder):
    strata = defaultdict(dict)
    for row in query_exact_rows(
        folder,
        build_specification_query("deduplicated_trades")
        + " WHERE timestamp IS NOT NULL",
    ):
        strata[format_quarter(row), row["action"]][row["trace_id"]] = (
            row["timestamp"],
            row["sku"],
            row["quantity"],
        )
    sample = trades.trade_audit_sample(spark, folder).collect()

    assert sorted(row[:3] for row in sample) == [
        (*key, n + 1)
        for key in sorted(strata)
        for n in range(min(25, len(strata[key])))
    ]
    assert len({row.trace_id for row in sample}) == len(sample)
    for row in sample:
        stratum = strata[row.quarter, row.action]
        assert row[4:] == (
            *stratum[row.trace_id],
            len(stratum),
            len(stratum) / min(25, len(stratum)),
        )
    if len(sample) >= 200:
        medians = {
            key: statistics.median_high(timestamp for timestamp, *_ in stratum.values())
            for key, stratum in strata.items()
        }
        assert (
            0.35
            <= statistics.mean(
                row.timestamp < medians[row.quarter, row.action] for row in sample
            )
            <= 0.65
        )
    assert_same_rows(
        draw_audit_sample(trades.deduplicated_trades(spark, folder).repartition(3)),
        sample,
    )
