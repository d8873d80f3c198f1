"""Data skew tests: one trace's five million trades (1,000 orders x 5,000 confirmations) must be spread across tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import input_file_name, spark_partition_id

from cellarbook.catalog.products import flatten_products
from cellarbook.operators import joins
from cellarbook.prices.quotes import typed_quotes
from cellarbook.streaming.trades import ExecutedTrades
from cellarbook.trades import enrichment, orders
from tests.builders import messages, prices, table, make_trade_messages
from tests.comparison import assert_same_rows

NOON = "2024-01-10 12:00"
ORDERS = [("hot", NOON, "ORDER", f"sell X {1 + i % 2}") for i in range(1000)]
CONFIRMATIONS = [
    ("hot", NOON, "TRANSACTION", "fee" if i % 5 else "7") for i in range(5000)
]
EXPECTED_COUNTS_BY_AMOUNT = [
    (1, "7", 500_000),
    (2, "7", 500_000),
    (1, "fee", 2_000_000),
    (2, "fee", 2_000_000),
    (-3, "1", 1),
]


@pytest.fixture
def hot(spark, configure, monkeypatch) -> DataFrame:
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    return messages(
        spark, [*ORDERS, *CONFIRMATIONS, *make_trade_messages("plain", NOON, "buy X 3")]
    )


def assert_distributed_across_tasks(
    trades: DataFrame, task_id: Column, expected: list[tuple]
) -> None:
    counts = trades.groupBy(task_id.alias("task"), *trades.columns).count().toPandas()
    assert counts.groupby("task")["count"].sum().max() <= counts["count"].sum() / 4
    assert_same_rows(
        counts.groupby(trades.columns)["count"].sum().reset_index().values.tolist(),
        expected,
    )


def test_skewed_order_confirmation_join_is_distributed_across_tasks(hot):
    trades = orders.executed_trades(hot).select("quantity", "transaction_amount")
    assert_distributed_across_tasks(
        trades, spark_partition_id(), EXPECTED_COUNTS_BY_AMOUNT
    )


def test_facts_are_priced_once_per_order_before_exploding(spark, hot):
    quotes = typed_quotes(prices(spark, [("X-1", "2024-01-01", 10.0)]))
    facts = enrichment.counted_facts(
        hot, flatten_products(table(spark, "id long, code string", [(1, "X")])), quotes
    )
    assert facts.count() == len(ORDERS) + 1
    expected = [(10.0, 2_500_000), (20.0, 2_500_000), (-30.0, 1)]
    assert_distributed_across_tasks(
        orders.explode_trades(facts).select("transaction_value"),
        spark_partition_id(),
        expected,
    )


def test_skewed_streaming_join_is_distributed_across_tasks(spark, hot, tmp_path):
    hot.withColumnRenamed("timestamp", "ts").write.parquet(str(tmp_path / "inbox"))
    job = ExecutedTrades(spark, str(tmp_path / "inbox"), str(tmp_path / "store"))
    job.catch_up()
    assert_distributed_across_tasks(
        job.result().select("quantity", "transaction_amount"),
        input_file_name(),
        EXPECTED_COUNTS_BY_AMOUNT,
    )
