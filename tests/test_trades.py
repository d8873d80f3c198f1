"""Tests for trade parsing, valuation, incremental loading and costing against hand-calculated results."""

from __future__ import annotations

import math
from datetime import date

import pytest

from cellarbook.inventory import costing
from cellarbook.prices.quotes import typed_quotes
from cellarbook.sources.location import Location
from cellarbook.sources.store import Store
from cellarbook.trades import incremental, orders, valuation
from tests.builders import at, messages, prices, make_trade_messages
from tests.comparison import assert_same_rows

UNPARSABLE_RESULT = (None, None, None)
ORDER_PARSING_CASES = {
    "sell X 5": ("sell", "X", 5),
    "rebuy X 5": ("buy", "X", -5),
    "sell X 12.5": ("sell", "X", 12),
    "buy\xa0X,\n 007 bottles": ("buy", "X,", -7),
    "buy back later, sell X 1 then buy Y 2": ("sell", "X", 1),
    f"buy X {2**63 - 1}": ("buy", "X", 1 - 2**63),
    f"buy X {2**63} or buy X 1": UNPARSABLE_RESULT,
    "sell X -3": UNPARSABLE_RESULT,
    "SELL X 3": UNPARSABLE_RESULT,
    "sell X ٣": UNPARSABLE_RESULT,
    None: UNPARSABLE_RESULT,
}


def test_parses_order_text_variants(spark):
    parsed_df = orders.parse_orders(
        messages(spark, [("t", None, "ORDER", text) for text in ORDER_PARSING_CASES])
    )
    assert_same_rows(
        parsed_df.select("details", "action", "sku", "quantity"),
        [(text, *fields) for text, fields in ORDER_PARSING_CASES.items()],
    )


def test_aggregates_skewed_trace_without_materializing_trades(spark):
    skewed_df = spark.range(200_000).selectExpr(
        "'hot' AS trace_id",
        "NULL::timestamp_ntz AS timestamp",
        "if(id < 100000, 'ORDER', 'TRANSACTION') AS message_type",
        "'sell X 2' AS details",
    )
    trade_counts_df = orders.counted_trades(skewed_df)
    assert_same_rows(
        trade_counts_df.agg(
            orders.count_trades(trade_counts_df),
            orders.sum_trades(trade_counts_df, "quantity"),
        ),
        [(10**10, 2 * 10**10)],
    )


def test_deduplication_does_not_overflow_on_large_unconfirmed_orders(spark):
    oversized_orders = [("never", None, "ORDER", f"sell X {2**63 - 1}")] * 2
    deduplicated_df = orders.deduplicate_trades_by_trace(
        messages(
            spark, [*oversized_orders, *make_trade_messages("t", None, "buy X 2") * 2]
        )
    )
    assert_same_rows(deduplicated_df, [("t", None, "buy", "X", -2, 4, -8)])


def test_valuation_uses_latest_quote_even_if_price_is_null(spark):
    trade_dates = {
        "before": "2024-01-01",
        "tie": "2024-01-02",
        "blank": "2024-06-01",
        "undated": None,
    }
    trades_df = orders.trades(
        messages(
            spark,
            [
                row
                for trace_id, day in trade_dates.items()
                for row in make_trade_messages(trace_id, day, "buy X 2")
            ],
        )
    )
    quotes = [
        ("X-10", "2024-01-02", 9.0),
        ("X-9", "2024-01-02", 3.0),
        ("X-9", "2024-01-02", math.nan),
        ("X-1", "2024-02-01", None),
    ]
    priced_df = valuation.with_market_price(
        trades_df, typed_quotes(prices(spark, quotes))
    )
    assert_same_rows(
        priced_df.select("trace_id", "price_time", "transaction_value"),
        [
            ("before", None, None),
            ("tie", at("2024-01-02"), -6.0),
            ("blank", at("2024-02-01"), None),
            ("undated", None, None),
        ],
    )


def test_incremental_load_matches_and_revalues_across_batches_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    first_batch = (
        messages(
            spark,
            [
                *make_trade_messages("q1", "2024-02-01", "sell X 1"),
                *make_trade_messages("q2", "2024-05-01", "sell X 1"),
                *make_trade_messages("q3", "2024-08-01", "sell X 1"),
                ("late", None, "TRANSACTION", "1"),
            ],
        ),
        typed_quotes(
            prices(spark, [("X-1", "2024-01-01", 10.0), ("X-2", "2024-07-01", 30.0)])
        ),
    )
    second_batch = messages(
        spark, make_trade_messages("late", None, "buy X 4")
    ), typed_quotes(prices(spark, [("X-3", "2024-03-01", 20.0)]))
    store = Store(spark, str(tmp_path))
    assert incremental.load_trades(store, "first", *first_batch) == [
        "2024Q1",
        "2024Q2",
        "2024Q3",
    ]
    unaffected_folders = store.folders(incremental.TRADES, ["2024Q1", "2024Q3"])

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Location, "move_to", lambda *_: 1 / 0)
        incremental.load_trades(store, "second", *second_batch)
    store = Store(spark, str(tmp_path))
    assert (store.loads, incremental.read_stored_trades(store).count()) == (
        ["first"],
        3,
    )

    assert incremental.load_trades(store, "second", *second_batch) == ["2024Q2", "none"]
    assert incremental.load_trades(store, "second", *second_batch) == []
    assert store.folders(incremental.TRADES, ["2024Q1", "2024Q3"]) == unaffected_folders
    assert_same_rows(
        incremental.read_stored_trades(store).select("trace_id", "market_price"),
        [("q1", 10.0), ("q2", 20.0), ("q3", 30.0), ("late", None), ("late", None)],
    )


def test_incremental_load_prunes_partitions_by_trace_and_quarter(
    spark, tmp_path, folders_read
):
    store = Store(spark, str(tmp_path))
    history_df = messages(
        spark,
        [
            row
            for i in range(200)
            for row in make_trade_messages(str(i), "2024-02-01", "sell X 1")
        ],
    )
    quotes = [
        (f"X-{month}", f"2024-{month:02}-01", float(month))
        for month in (1, 2, 4, 5, 9, 12)
    ]
    incremental.load_trades(
        store, "history", history_df, typed_quotes(prices(spark, quotes))
    )
    folders_before = {name: set(store.folders(name)) for name in store.table_names()}

    folders_read.clear()
    late_order_df = messages(spark, [("7", "2024-08-01", "ORDER", "sell X 2")])
    incremental.load_trades(
        store, "small", late_order_df, typed_quotes(prices(spark, []))
    )
    partitions_read = {
        name: [
            folder.rpartition("=")[2]
            for folder in sorted(folders_before[name] & {*folders_read})
        ]
        for name in folders_before
    }
    assert (
        len(partitions_read.pop("order_ledger"))
        == 1
        < len(folders_before["order_ledger"])
    )
    assert partitions_read == {
        "quotes": ["2024Q3"],
        "closing_quotes": ["2024Q1", "2024Q2"],
        "trades": [],
    }
    assert all(
        folders <= set(store.folders(name)) for name, folders in folders_before.items()
    )
    assert_same_rows(
        incremental.read_stored_trades(store)
        .where("quantity = 2")
        .select("market_price"),
        [(5.0,)],
    )


def test_fifo_and_average_cost(spark):
    priced_orders = [
        ("2024-01-01", "buy X 10", 1.0),
        ("2024-02-01", "buy X 10", 3.0),
        ("2024-03-01", "sell X 15", 5.0),
        ("2024-04-01", "sell X 8", 7.0),
        ("2024-07-01", "buy X 3", 2.0),
    ]
    trades_df = orders.counted_trades(
        messages(
            spark,
            [
                row
                for day, order, _ in priced_orders
                for row in make_trade_messages(day, day, order)
            ],
        )
    )
    quotes_df = typed_quotes(
        prices(spark, [("X-1", day, price) for day, _, price in priced_orders])
    )
    assert_same_rows(
        costing.compute_fifo_profit(trades_df, quotes_df),
        [
            ("X", "2024Q1", 15, 75.0, 25.0, 50.0),
            ("X", "2024Q2", 5, 35.0, 15.0, 20.0),
            ("X", "2024Q3", 3, 21.0, 6.0, 15.0),
        ],
    )
    expected_by_month = {
        1: (-10, 1.0),
        2: (-20, 2.0),
        3: (-5, 2.0),
        4: (3, 7.0),
        7: (0, None),
    }
    assert_same_rows(
        costing.compute_moving_average_cost(trades_df, quotes_df),
        [
            ("X", date(2024, month, 1), *state)
            for month, state in expected_by_month.items()
        ],
    )
